WITH {{stored}},
trends AS (
    SELECT p.market_id, p.month, month(p.first_day) AS of_year, p.inflation,
        CASE WHEN count(*) = 13 THEN sum(o.inflation / if(abs(o.month_no - p.month_no) = 6, 24, 12)) END AS trend
    FROM prices p JOIN prices o ON o.market_id = p.market_id AND abs(o.month_no - p.month_no) <= 6
    GROUP BY 1, 2, 3, 4
),
effects AS (
    SELECT market_id, of_year, avg(inflation - trend) AS effect FROM trends WHERE trend IS NOT NULL GROUP BY ALL
),
seasons AS (
    SELECT market_id, of_year, effect - avg(effect) OVER (PARTITION BY market_id) AS seasonal
    FROM effects QUALIFY count(*) OVER (PARTITION BY market_id) = 12
)
SELECT market_id, month, inflation AS inflation_rate, round(t.trend::DECIMAL(38, 10), 4)::DOUBLE AS trend,
    round(s.seasonal::DECIMAL(38, 10), 4)::DOUBLE AS seasonal,
    round((inflation - s.seasonal)::DECIMAL(38, 10), 4)::DOUBLE AS adjusted
FROM trends t LEFT JOIN seasons s USING (market_id, of_year)
