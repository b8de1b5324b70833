WITH {{stored}},
calendar AS (
    SELECT market_id,
        strftime(unnest(generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH)), '%Y-%m') AS month
    FROM levels GROUP BY market_id
),
inputs AS (
    SELECT market_id, month, interest_8 AS nominal, inflation AS inflation_rate
    FROM calendar LEFT JOIN levels USING (market_id, month)
),
{{real_rate}},
windows AS (
    SELECT *, count(*) FILTER (inflation_rate > -100) OVER last_year AS usable,
        product(1 + inflation_rate / 100) OVER last_year AS factor
    FROM real_rates WINDOW last_year AS (PARTITION BY market_id ORDER BY month ROWS 11 PRECEDING)
)
SELECT market_id, month, round(nominal, 4)::DECIMAL(11, 4) AS nominal_rate, inflation_rate, real_rate,
    CASE WHEN usable = 12 THEN round((100 * (factor - 1))::DECIMAL(38, 10), 4)::DOUBLE END AS inflation_12m,
    usable::INT AS months_in_window
FROM windows
