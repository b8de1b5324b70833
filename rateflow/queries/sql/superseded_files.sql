WITH {{bronze}},
{{current}},
offers AS (SELECT DISTINCT market_id, source_file, series, obs_date FROM delivered)
SELECT market_id, source_file, count(*) AS observation_count, count(c.ingested_at) AS current_count,
    current_count = 0 AS is_superseded
FROM offers LEFT JOIN current_rows c USING (market_id, source_file, series, obs_date) GROUP BY market_id, source_file
