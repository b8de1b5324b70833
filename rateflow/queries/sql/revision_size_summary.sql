WITH {{bronze}},
revisions AS (
    SELECT market_id, series, obs_date,
        last(rate ORDER BY ingested_at, source_file, rate) - first(rate ORDER BY ingested_at, source_file, rate)
            AS revision
    FROM delivered WHERE rate IS NOT NULL GROUP BY ALL
)
SELECT market_id, series, year(obs_date)::INT AS obs_year, count(*) AS observation_count,
    count(*) FILTER (revision <> 0) AS revised_count, sum(revision)::DECIMAL(21, 4) AS net_revision,
    sum(abs(revision))::DECIMAL(21, 4) AS total_abs_revision, max(abs(revision)) AS max_abs_revision
FROM revisions GROUP BY ALL
