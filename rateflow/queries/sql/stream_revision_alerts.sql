WITH {{bronze}},
ordered AS (
    SELECT *, first_value(rate) OVER in_order AS first_rate, last_value(rate) OVER in_order AS latest_rate
    FROM delivered WHERE rate IS NOT NULL
    WINDOW in_order AS (
        PARTITION BY market_id, series, obs_date ORDER BY ingested_at, source_file, rate
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
)
SELECT market_id, series, obs_date, count(DISTINCT rate)::INT AS distinct_rates, first_rate, latest_rate,
    min(ingested_at) FILTER (rate <> first_rate) AS first_changed_at
FROM ordered GROUP BY ALL HAVING count(DISTINCT rate) > 1
