WITH {{bronze}}
SELECT market_id, source_file, obs_date, rate, ingested_at FROM typed WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY market_id, source_file, obs_date ORDER BY ingested_at DESC, rate DESC NULLS LAST) = 1
