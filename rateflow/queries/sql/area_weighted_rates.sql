WITH {{stored}},
members AS (
    SELECT *, sum(weight) OVER (PARTITION BY area) AS area_weight
    FROM markets WHERE area IS NOT NULL AND isfinite(weight) AND weight > 0
)
SELECT area, month, count(*) AS market_count,
    round((sum(weight * interest) / sum(weight))::DECIMAL(38, 10), 4)::DOUBLE AS nominal_rate,
    round((sum(weight * inflation) / sum(weight))::DECIMAL(38, 10), 4)::DOUBLE AS inflation_rate,
    sum(weight) / any_value(area_weight) AS coverage
FROM levels JOIN members USING (market_id) WHERE interest IS NOT NULL AND inflation IS NOT NULL GROUP BY area, month
