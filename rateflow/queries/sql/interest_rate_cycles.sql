WITH {{stored}},
steps AS (
    SELECT market_id, month, interest_4 AS level, lag(interest_4) OVER (PARTITION BY market_id ORDER BY month) AS previous
    FROM levels WHERE interest IS NOT NULL
),
moves AS (
    SELECT *, if(level > previous, 'up', 'down') AS direction,
        direction IS DISTINCT FROM lag(direction) OVER (PARTITION BY market_id ORDER BY month) AS turns
    FROM steps WHERE abs(level - previous) >= 0.0005
),
cycles AS (SELECT *, (sum(turns::INT) OVER (PARTITION BY market_id ORDER BY month))::INT AS cycle_no FROM moves)
SELECT market_id, cycle_no, direction, min(month) AS start_month, max(month) AS end_month, count(*)::INT AS move_count,
    arg_min(previous, month)::DECIMAL(10, 4) AS from_rate, arg_max(level, month)::DECIMAL(10, 4) AS to_rate
FROM cycles GROUP BY ALL
