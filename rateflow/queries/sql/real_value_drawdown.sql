WITH {{factors}},
worth AS (
    SELECT *, product(interest_factor / inflation_factor) OVER (PARTITION BY market_id ORDER BY month) AS value
    FROM factors
),
ratios AS (SELECT *, value / greatest(1, max(value) OVER (PARTITION BY market_id ORDER BY month)) AS ratio FROM worth)
SELECT market_id, arg_max(value, month) AS final_value, min(ratio) AS worst_ratio,
    first(month ORDER BY round(ratio, 9), month) AS trough_month,
    (count(*) FILTER (round(ratio, 9) < 1))::INT AS months_below_peak
FROM ratios GROUP BY market_id
