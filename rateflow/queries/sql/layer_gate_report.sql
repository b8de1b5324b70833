WITH {{bronze}},
tagged AS (
    SELECT market_id, 'bronze' AS layer, obs_date, rate FROM typed
    UNION ALL SELECT market_id, 'silver', obs_date, rate FROM silver_rates
    UNION ALL SELECT market_id, 'register', NULL, NULL FROM markets
)
SELECT market_id, count(*) FILTER (layer = 'bronze') AS bronze_rows,
    count(*) FILTER (layer = 'bronze' AND obs_date IS NULL) AS null_dates,
    count(*) FILTER (layer = 'bronze' AND rate IS NULL) AS null_rates,
    count(*) FILTER (layer = 'silver') AS silver_rows,
    CASE WHEN bronze_rows = 0 THEN 'bronze_empty' WHEN null_dates > 0 THEN 'null_key'
        WHEN silver_rows = 0 THEN 'silver_empty' END AS failed_gate
FROM tagged GROUP BY market_id
