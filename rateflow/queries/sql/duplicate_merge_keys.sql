WITH {{bronze}},
dated AS (
    SELECT *, ingested_at = max(ingested_at) OVER (PARTITION BY market_id, source_file, obs_date) AS in_last_load,
        coalesce(rate::VARCHAR, 'null') AS rate_text
    FROM typed WHERE obs_date IS NOT NULL
)
SELECT market_id, source_file, obs_date, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count,
    count(DISTINCT rate_text) AS distinct_rates, min(rate) AS min_rate, max(rate) AS max_rate,
    count(DISTINCT rate_text) FILTER (in_last_load) > 1 AS is_ambiguous
FROM dated GROUP BY market_id, source_file, obs_date HAVING count(*) > 1
