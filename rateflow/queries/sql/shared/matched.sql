-- Needs `typed`. What merging its dated rows into the stored silver table would do to each key.
winners AS (
    SELECT market_id, source_file, obs_date, rate FROM typed WHERE obs_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY market_id, source_file, obs_date ORDER BY ingested_at DESC, rate DESC NULLS LAST) = 1
),
matched AS (
    SELECT market_id, source_file, obs_date, max(w.rate) AS rate,
        CASE WHEN count(s.obs_date) = 0 THEN 'insert' WHEN count(w.obs_date) = 0 THEN 'keep'
            WHEN bool_or(s.rate IS DISTINCT FROM w.rate) THEN 'update' ELSE 'unchanged' END AS change
    FROM winners w FULL JOIN silver_rates s USING (market_id, source_file, obs_date) GROUP BY 1, 2, 3
)
