WITH {{bronze}}
SELECT market_id, count(*) FILTER (obs_date IS NULL) AS null_keys FROM typed GROUP BY market_id
