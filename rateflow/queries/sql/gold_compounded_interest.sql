WITH {{stored}},
{{days}},
accrued AS (
    SELECT market_id, strftime(obs_date, '%Y-%m') AS month, count(*) AS day_count,
        100 * (product(1 + mean_rate / 100) FILTER (mean_rate > -100) - 1) AS nominal
    FROM days GROUP BY ALL
),
months AS (
    SELECT market_id, month, coalesce(day_count, 0)::INT AS day_count, coalesce(nominal, 0) AS nominal,
        coalesce(inflation, 0)::DECIMAL(10, 4) AS inflation_rate
    FROM levels LEFT JOIN accrued USING (market_id, month)
)
SELECT market_id, month, day_count, round(nominal::DECIMAL(38, 10), 4)::DOUBLE AS nominal_rate, inflation_rate,
    round((100 * ((1 + nominal / 100) / nullif(1 + inflation_rate / 100, 0) - 1))::DECIMAL(38, 10), 4)::DOUBLE
        AS real_rate
FROM months
