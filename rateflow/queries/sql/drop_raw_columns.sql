WITH {{bronze}}
SELECT market_id, source_file, obs_date, rate FROM typed
