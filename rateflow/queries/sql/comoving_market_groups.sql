WITH RECURSIVE {{stored}},
located AS (SELECT * FROM prices JOIN markets USING (market_id)),
links AS MATERIALIZED (
    SELECT a.market_id, b.market_id AS other_id FROM located a JOIN located b USING (area, month)
    GROUP BY 1, 2
    HAVING count(*) >= 24 AND min(a.inflation) < max(a.inflation) AND min(b.inflation) < max(b.inflation)
        AND round(corr(a.inflation, b.inflation), 9) >= 0.85
),
reached(market_id, other_id) AS (
    SELECT market_id, market_id FROM markets
    UNION
    SELECT r.market_id, l.other_id FROM reached r JOIN links l ON l.market_id = r.other_id
)
SELECT market_id, min(other_id) AS group_id, count(*) AS group_size FROM reached GROUP BY market_id
