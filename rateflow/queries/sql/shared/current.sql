-- Needs `delivered`. The newest delivery of each observation.
current_rows AS (
    SELECT market_id, series, obs_date, rate, source_file, ingested_at FROM delivered
    QUALIFY row_number() OVER (
        PARTITION BY market_id, series, obs_date
        ORDER BY ingested_at DESC, source_file DESC, rate DESC NULLS LAST) = 1
)
