WITH {{highest}}
SELECT *, (sum(inflation) OVER (PARTITION BY market_id ORDER BY month ROWS 11 PRECEDING))::DECIMAL(20, 4) AS trailing_sum
FROM highest
