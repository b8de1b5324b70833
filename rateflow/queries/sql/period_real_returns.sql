WITH {{factors}},
periods AS (
    SELECT *, unnest([left(month, 4) || '-Q' || quarter(first_day), left(month, 4), 'all']) AS period FROM factors
)
SELECT market_id, period, count(*)::INT AS month_count, sum(p.day_count)::INT AS day_count,
    product(p.interest_factor) AS interest_factor, product(p.inflation_factor) AS inflation_factor,
    product(p.interest_factor) / product(p.inflation_factor) AS real_factor
FROM periods p GROUP BY market_id, period
