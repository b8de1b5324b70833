WITH {{stored}},
numbered AS (SELECT *, month(first_day) AS m FROM prices)
SELECT market_id, year(first_day)::INT AS obs_year,
    max(inflation) FILTER (m = 1) AS m01, max(inflation) FILTER (m = 2) AS m02, max(inflation) FILTER (m = 3) AS m03,
    max(inflation) FILTER (m = 4) AS m04, max(inflation) FILTER (m = 5) AS m05, max(inflation) FILTER (m = 6) AS m06,
    max(inflation) FILTER (m = 7) AS m07, max(inflation) FILTER (m = 8) AS m08, max(inflation) FILTER (m = 9) AS m09,
    max(inflation) FILTER (m = 10) AS m10, max(inflation) FILTER (m = 11) AS m11, max(inflation) FILTER (m = 12) AS m12,
    CASE WHEN count(*) FILTER (inflation > -100) = 12
        THEN round((100 * (product(1 + inflation / 100) - 1))::DECIMAL(38, 10), 4)::DOUBLE END AS year_rate
FROM numbered GROUP BY market_id, obs_year
