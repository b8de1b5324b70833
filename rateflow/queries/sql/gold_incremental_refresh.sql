WITH old_gold AS (
WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
{{gold}}
SELECT * FROM gold
),
new_gold AS (
WITH {{bronze}},
{{accepted}},
{{merged}},
{{routed}},
{{gold}}
SELECT * FROM gold
)
SELECT n.market_id, n.month, if(o.month IS NULL, 'insert', 'update') AS change,
    n.nominal_rate, n.inflation_rate, n.real_rate, n.inflation_12m,
    o.real_rate AS old_real_rate, o.inflation_12m AS old_inflation_12m
FROM (SELECT * FROM new_gold EXCEPT SELECT * FROM old_gold) n LEFT JOIN old_gold o USING (market_id, month)
