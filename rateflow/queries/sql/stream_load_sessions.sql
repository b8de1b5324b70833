WITH instants AS (SELECT DISTINCT market_id, ingested_at FROM bronze_rates),
pauses AS (
    SELECT *, epoch_us(ingested_at) - lag(epoch_us(ingested_at)) OVER (PARTITION BY market_id ORDER BY ingested_at) AS pause
    FROM instants
),
sessions AS (
    SELECT *, count(*) FILTER (pause > 30 * 60000000) OVER (PARTITION BY market_id ORDER BY ingested_at) AS session_no
    FROM pauses
)
SELECT market_id, min(ingested_at) AS session_start, max(ingested_at) AS session_end, count(*) AS row_count,
    count(*) FILTER (contains(source_file, 'selic')) AS interest_rows,
    count(*) FILTER (contains(source_file, 'ipca')) AS inflation_rows
FROM bronze_rates JOIN sessions USING (market_id, ingested_at) GROUP BY market_id, session_no
