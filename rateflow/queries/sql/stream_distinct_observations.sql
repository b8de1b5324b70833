WITH {{bronze}}
SELECT DISTINCT market_id, series, obs_date, rate FROM delivered WHERE rate IS NOT NULL
