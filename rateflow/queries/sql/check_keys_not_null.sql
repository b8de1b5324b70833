WITH {{bronze}}
SELECT market_id, source_file, count(*) AS null_keys FROM typed WHERE obs_date IS NULL GROUP BY ALL
