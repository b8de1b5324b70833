-- Needs `observations`. Monthly levels; whole numbers keep the rounding exact, since DuckDB divides in doubles.
month_totals AS (
    SELECT market_id, date_trunc('month', obs_date)::DATE AS first_day,
        sum((rate * 10000)::BIGINT) FILTER (series = 'selic') AS total,
        count(rate) FILTER (series = 'selic') AS n,
        max(rate) FILTER (series = 'ipca') AS inflation
    FROM observations GROUP BY ALL
),
levels AS (
    SELECT market_id, first_day, strftime(first_day, '%Y-%m') AS month,
        year(first_day) * 12 + month(first_day) AS month_no, inflation,
        total / n / 10000 AS interest,
        (sign(total) * ((abs(total) * 20000 + n) // (2 * n)))::DECIMAL(18, 0) * 0.00000001 AS interest_8,
        (sign(total) * ((abs(total) * 2 + n) // (2 * n)))::DECIMAL(18, 0) * 0.0001 AS interest_4
    FROM month_totals
)
