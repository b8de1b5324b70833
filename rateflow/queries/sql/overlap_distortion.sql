WITH {{stored}},
{{days}},
even AS (
    SELECT market_id, strftime(obs_date, '%Y-%m') AS month, count(*) FILTER (n > 1) AS repeated,
        round(avg(total / n / 10000)::DECIMAL(38, 10), 4)::DOUBLE AS even_nominal_rate
    FROM day_totals GROUP BY ALL
),
lowest AS (
    SELECT market_id, strftime(obs_date, '%Y-%m') AS month, min(rate) AS lowest_inflation_rate
    FROM observations WHERE series = 'ipca' GROUP BY ALL
)
SELECT market_id, month, coalesce(repeated, 0)::INT AS repeated_days,
    round(interest::DECIMAL(38, 10), 4)::DOUBLE AS nominal_rate, even_nominal_rate, inflation AS inflation_rate,
    lowest_inflation_rate
FROM levels LEFT JOIN even USING (market_id, month) LEFT JOIN lowest USING (market_id, month)
WHERE nominal_rate <> even_nominal_rate OR inflation <> lowest_inflation_rate
