-- Needs `observations`. Daily interest, as the plain mean and rounded to 4 places.
day_totals AS (
    SELECT market_id, obs_date, sum((rate * 10000)::BIGINT) AS total, count(*) AS n
    FROM observations WHERE series = 'selic' GROUP BY ALL
),
days AS (
    SELECT market_id, obs_date, total / n / 10000 AS mean_rate,
        ((sign(total) * ((abs(total) * 2 + n) // (2 * n)))::DECIMAL(12, 0) * 0.0001)::DECIMAL(10, 4) AS rate
    FROM day_totals
)
