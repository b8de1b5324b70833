WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
{{gold}}
SELECT market_id, month, 1 + inflation_rate / 100 AS growth_factor,
    CASE WHEN inflation_rate > -100 THEN ln(growth_factor) END AS log_growth,
    CASE WHEN inflation_rate > -100 THEN inflation_rate / 100 END AS fraction, real_rate
FROM real_rates
