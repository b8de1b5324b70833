WITH {{factors}},
years AS (
    SELECT f.market_id, f.month, any_value(pow(f.interest_factor, 252 / f.day_count)) AS annualized,
        if(count(*) = 12, product(e.interest_factor), NULL) AS money,
        if(count(*) = 12, product(e.inflation_factor), NULL) AS goods
    FROM factors f JOIN factors e ON e.market_id = f.market_id AND f.month_no - e.month_no BETWEEN 0 AND 11
    GROUP BY 1, 2
)
SELECT market_id, month, round((100 * (annualized - 1))::DECIMAL(38, 10), 4)::DOUBLE AS annualized_interest,
    round((100 * (money - 1))::DECIMAL(38, 10), 4)::DOUBLE AS interest_12m,
    round((100 * (goods - 1))::DECIMAL(38, 10), 4)::DOUBLE AS inflation_12m,
    round((100 * (money / goods - 1))::DECIMAL(38, 10), 4)::DOUBLE AS real_rate_12m
FROM years
