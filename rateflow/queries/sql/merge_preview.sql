WITH {{bronze}},
{{matched}},
tagged AS (
    SELECT market_id, source_file, change FROM matched
    UNION ALL SELECT market_id, source_file, 'null_key' FROM typed WHERE obs_date IS NULL
)
SELECT market_id, source_file, count(*) FILTER (change = 'insert') AS inserted,
    count(*) FILTER (change = 'update') AS updated, count(*) FILTER (change = 'unchanged') AS unchanged,
    count(*) FILTER (change = 'keep') AS kept, count(*) FILTER (change = 'null_key') AS null_keys
FROM tagged GROUP BY ALL
