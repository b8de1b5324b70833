WITH RECURSIVE {{stored}},
below(market_id, member_id) AS (
    SELECT market_id, market_id FROM markets
    UNION
    SELECT b.market_id, m.market_id FROM below b JOIN markets m ON m.parent_id = b.member_id
)
SELECT b.market_id, month, count(*) AS member_count, sum(weight) AS total_weight,
    round((sum(weight * inflation) / sum(weight))::DECIMAL(38, 10), 4)::DOUBLE AS inflation_rate
FROM below b JOIN markets m ON m.market_id = b.member_id JOIN prices p ON p.market_id = b.member_id
WHERE isfinite(weight) AND weight > 0 GROUP BY 1, 2
