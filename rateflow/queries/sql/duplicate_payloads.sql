WITH {{folder}},
record_sets AS (
    SELECT market_id, file_path, uploaded_at, upload_id, list_sort(list(DISTINCT [raw_date, raw_value])) AS pairs
    FROM landed WHERE raw_date IS NOT NULL GROUP BY ALL
)
SELECT market_id, file_path,
    first_value(file_path) OVER (PARTITION BY market_id, pairs ORDER BY uploaded_at, upload_id) AS original_path,
    len(pairs) AS pair_count
FROM record_sets QUALIFY file_path <> original_path
