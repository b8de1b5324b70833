WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
{{gold}},
complete AS (
    SELECT market_id, max(month) AS month, strftime(max(first_day) - INTERVAL 1 YEAR, '%Y-%m') AS year_ago
    FROM levels WHERE interest IS NOT NULL AND inflation IS NOT NULL GROUP BY market_id
)
SELECT m.market_id, market_name, c.month, g.nominal_rate, g.inflation_rate, g.real_rate, g.inflation_12m,
    earlier.inflation_12m AS inflation_12m_year_ago
FROM markets m
LEFT JOIN complete c ON c.market_id = m.market_id
LEFT JOIN gold g ON g.market_id = m.market_id AND g.month = c.month
LEFT JOIN gold earlier ON earlier.market_id = m.market_id AND earlier.month = c.year_ago
