WITH {{stored}},
pairs AS (SELECT DISTINCT market_id, series, obs_date, rate FROM observations),
medians AS (
    SELECT market_id, series, list_sort(list(rate))[(count(*) + 1) // 2] AS median_rate FROM pairs GROUP BY ALL
),
deviations AS (
    SELECT market_id, series, median_rate,
        list_sort(list(abs(rate - median_rate)))[(count(*) + 1) // 2] AS median_deviation
    FROM pairs JOIN medians USING (market_id, series) GROUP BY market_id, series, median_rate
)
SELECT market_id, series, obs_date, rate, median_rate, median_deviation
FROM pairs JOIN deviations USING (market_id, series) WHERE abs(rate - median_rate) > 10 * median_deviation
