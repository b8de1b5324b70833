WITH {{requests}},
{{stored}},
{{days}},
dated AS (
    SELECT market_id, 'selic' AS series, obs_date AS day, 1 + mean_rate / 100 AS factor FROM days WHERE mean_rate > -100
    UNION ALL
    SELECT market_id, 'ipca', first_day, 1 + inflation / 100 FROM prices WHERE inflation > -100
)
SELECT request_id, count(factor)::INT AS period_count, min(day) AS first_date, max(day) AS last_date,
    product(factor) AS growth_factor
FROM requests r
LEFT JOIN dated d ON d.market_id = r.market_id AND d.series = r.series AND day BETWEEN start_date AND end_date
GROUP BY request_id
