WITH {{uploads}},
files AS (
    SELECT *, true AS is_new FROM latest
    UNION ALL
    SELECT *, false FROM uploads
    QUALIFY row_number() OVER (PARTITION BY market_id, file_path ORDER BY uploaded_at, upload_id) = 1
),
{{payloads}},
old_log AS (SELECT market_id, source_file, raw_date, raw_value FROM landed WHERE NOT is_new),
new_log AS (SELECT market_id, source_file, raw_date, raw_value FROM landed WHERE is_new),
tagged AS (
    SELECT *, 'old' AS kind FROM old_log
    UNION ALL SELECT *, 'new' FROM new_log
    UNION ALL SELECT *, 'added' FROM (FROM new_log EXCEPT ALL FROM old_log)
    UNION ALL SELECT *, 'removed' FROM (FROM old_log EXCEPT ALL FROM new_log)
)
SELECT market_id, source_file, count(*) FILTER (kind = 'old') AS old_rows, count(*) FILTER (kind = 'new') AS new_rows,
    count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'removed') AS rows_removed
FROM tagged GROUP BY ALL
