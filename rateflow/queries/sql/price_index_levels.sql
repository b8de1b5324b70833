WITH {{stored}},
chained AS (SELECT *, if(inflation > -100, 1 + inflation / 100, 1) AS factor FROM prices)
SELECT p.market_id, p.month, 100 * product(o.factor) FILTER (o.month <= p.month) AS price_index,
    product(o.factor) FILTER (o.month <= p.month AND year(o.first_day) = year(p.first_day)) AS ytd_factor,
    coalesce(product(o.factor) FILTER (o.month > p.month), 1) AS to_latest_factor
FROM chained p JOIN chained o USING (market_id) GROUP BY ALL
