WITH {{factors}},
losses AS (
    SELECT *, round((100 * (interest_factor / inflation_factor - 1))::DECIMAL(38, 10), 4)::DOUBLE AS real_rate,
        month_no - row_number() OVER (PARTITION BY market_id ORDER BY month) AS run
    FROM factors WHERE real_rate < 0
)
SELECT market_id, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS month_count,
    min(real_rate) AS worst_rate, first(month ORDER BY real_rate, month) AS worst_month
FROM losses GROUP BY market_id, run
