WITH {{bronze}},
{{accepted}}
SELECT market_id, source_file, obs_date, rate FROM accepted
