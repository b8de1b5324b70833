WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
{{gold}}
SELECT * FROM gold
