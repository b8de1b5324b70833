WITH {{bronze}}
SELECT market_id, source_file, obs_date,
    first_value(t.rate) OVER (
        PARTITION BY market_id, source_file, obs_date ORDER BY ingested_at DESC, t.rate DESC NULLS LAST) AS rate
FROM typed t WHERE obs_date IS NOT NULL
