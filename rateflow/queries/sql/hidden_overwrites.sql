WITH {{folder}},
raw AS (
    SELECT market_id, source_file, raw_date, raw_value, ingested_at, false AS is_landed FROM bronze_rates
    UNION ALL
    SELECT market_id, source_file, raw_date, raw_value, uploaded_at, true
    FROM landed SEMI JOIN bronze_rates USING (market_id, source_file)
),
{{typed}},
winners AS (
    SELECT * FROM typed WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, source_file, obs_date, is_landed ORDER BY ingested_at DESC, rate DESC NULLS LAST) = 1
)
SELECT market_id, source_file AS file_path,
    count(*) FILTER (logged.is_landed IS NULL) AS new_dates, count(logged.is_landed) AS revised_dates,
    min(obs_date) AS first_date, max(obs_date) AS last_date
FROM (FROM winners WHERE is_landed) offered
LEFT JOIN (FROM winners WHERE NOT is_landed) logged USING (market_id, source_file, obs_date)
WHERE logged.is_landed IS NULL OR offered.rate IS DISTINCT FROM logged.rate
GROUP BY ALL
