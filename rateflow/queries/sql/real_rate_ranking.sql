WITH {{stored}},
inputs AS (
    SELECT market_id, month, interest_8 AS nominal, inflation AS inflation_rate
    FROM levels WHERE interest IS NOT NULL AND inflation > -100
),
{{real_rate}}
SELECT month, 'high' AS side, row_number() OVER (PARTITION BY month ORDER BY real_rate DESC, market_id)::INT AS rank_no,
    market_id, real_rate
FROM real_rates QUALIFY rank_no <= 10
UNION ALL
SELECT month, 'low', row_number() OVER (PARTITION BY month ORDER BY real_rate, market_id)::INT AS rank_no,
    market_id, real_rate
FROM real_rates QUALIFY rank_no <= 10
