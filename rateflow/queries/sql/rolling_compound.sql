WITH {{highest}}
SELECT *,
    100 * (product(1 + inflation / 100) FILTER (inflation > -100) OVER (
        PARTITION BY market_id ORDER BY month ROWS 11 PRECEDING) - 1) AS compounded
FROM highest
