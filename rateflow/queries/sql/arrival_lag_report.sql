WITH {{bronze}},
arrivals AS (SELECT market_id, series, obs_date, min(ingested_at) AS arrived_at FROM delivered GROUP BY ALL),
lags AS (
    SELECT series, strftime(obs_date, '%Y-%m') AS month,
        (make_timestamp(epoch_us(arrived_at))::DATE - obs_date)::INT AS days,
        arrived_at > min(arrived_at) OVER (
            PARTITION BY market_id, series ORDER BY obs_date ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS is_late
    FROM arrivals
)
SELECT series, month, count(*) AS observation_count, list_sort(list(days))[(count(*) + 1) // 2] AS median_lag,
    list_sort(list(days))[(95 * count(*) + 99) // 100] AS p95_lag, max(days) AS max_lag,
    count(*) FILTER (is_late) AS out_of_order
FROM lags GROUP BY series, month
