WITH {{stored}},
{{days}},
indexed AS (
    SELECT *, product(if(rate > -100, 1 + rate / 100, 1)) OVER (PARTITION BY market_id ORDER BY obs_date) AS accrual_index
    FROM days
),
calendar AS (
    SELECT market_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS calendar_date
    FROM days GROUP BY market_id
)
SELECT c.market_id, calendar_date, obs_date AS rate_date, rate, accrual_index
FROM calendar c ASOF JOIN indexed i ON i.market_id = c.market_id AND calendar_date >= obs_date
