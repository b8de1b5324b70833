WITH silver AS (SELECT * FROM silver_rates),
{{routed}}
SELECT * FROM observations
