WITH {{stored}},
{{days}},
changes AS (SELECT *, rate - lag(rate) OVER (PARTITION BY market_id ORDER BY obs_date) AS change FROM days)
SELECT market_id, obs_date, (count(*) OVER recent)::INT AS day_count, min(rate) OVER recent AS min_rate,
    max(rate) OVER recent AS max_rate, stddev_samp(change * 10000) OVER recent / 10000 AS volatility
FROM changes WINDOW recent AS (PARTITION BY market_id ORDER BY obs_date RANGE INTERVAL 89 DAY PRECEDING)
