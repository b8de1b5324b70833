-- Needs `accepted`. The stored silver table after those rows are upserted.
winners AS (
    SELECT market_id, source_file, obs_date, rate FROM accepted
    QUALIFY row_number() OVER (
        PARTITION BY market_id, source_file, obs_date ORDER BY ingested_at DESC, rate DESC NULLS LAST) = 1
),
silver AS (
    SELECT s.market_id, s.source_file, s.obs_date, if(w.market_id IS NULL, s.rate, w.rate) AS rate
    FROM silver_rates s LEFT JOIN winners w USING (market_id, source_file, obs_date)
    UNION ALL
    SELECT * FROM winners ANTI JOIN silver_rates USING (market_id, source_file, obs_date)
)
