WITH {{stored}},
numbered AS (SELECT *, row_number() OVER (PARTITION BY market_id ORDER BY month) AS place FROM prices)
SELECT p.market_id, p.month, horizon, count(*)::INT AS months_used, sum(e.inflation)::DECIMAL(20, 4) AS simple_sum,
    round((100 * (product(1 + e.inflation / 100) FILTER (e.inflation > -100) - 1))::DECIMAL(38, 10), 4)::DOUBLE
        AS compounded
FROM (SELECT *, unnest([3, 6, 12, 24]) AS horizon FROM numbered) p
JOIN numbered e ON e.market_id = p.market_id AND e.place BETWEEN p.place - horizon + 1 AND p.place
GROUP BY ALL
