WITH silver AS (SELECT * FROM silver_rates),
{{routed}},
counts AS (
    SELECT market_id, strftime(obs_date, '%Y-%m') AS month, series, count(rate) AS rates FROM observations GROUP BY ALL
),
slots AS (SELECT DISTINCT market_id, month, unnest(['selic', 'ipca']) AS series FROM counts)
SELECT market_id, month, series, if(rates IS NULL, 'no_rows', 'only_nulls') AS reason,
    (SELECT max(e.month) FROM counts e
        WHERE e.market_id = s.market_id AND e.series = s.series AND e.month < s.month AND e.rates > 0)
        AS last_month_with_rate
FROM slots s LEFT JOIN counts USING (market_id, month, series) WHERE coalesce(rates, 0) = 0
