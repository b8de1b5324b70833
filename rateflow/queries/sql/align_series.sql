WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
{{levels}}
SELECT market_id, month, interest_8::DECIMAL(14, 8) AS interest, inflation FROM levels
