-- Needs `observations`. The gold table.
{{levels}},
inputs AS (
    SELECT market_id, month, coalesce(interest_8, 0) AS nominal, coalesce(inflation, 0) AS inflation_rate FROM levels
),
{{real_rate}},
gold AS (
    SELECT market_id, month, round(nominal, 4)::DECIMAL(11, 4) AS nominal_rate,
        inflation_rate::DECIMAL(10, 4) AS inflation_rate, real_rate,
        round((100 * (product(1 + inflation_rate / 100) FILTER (inflation_rate > -100) OVER (
            PARTITION BY market_id ORDER BY month ROWS 11 PRECEDING) - 1))::DECIMAL(38, 10), 4)::DOUBLE AS inflation_12m
    FROM real_rates
)
