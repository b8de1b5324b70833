WITH silver AS (SELECT * REPLACE (0 AS market_id) FROM silver_rates),
{{routed}},
{{gold}}
SELECT * EXCLUDE (market_id) FROM gold
