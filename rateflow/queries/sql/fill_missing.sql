WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
{{gold}}
SELECT market_id, month, nominal::DECIMAL(14, 8) AS interest, inflation_rate::DECIMAL(10, 4) AS inflation FROM inputs
