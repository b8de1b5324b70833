WITH {{bronze}},
{{stored}},
latest_dates AS (
    SELECT market_id, series,
        (SELECT max(obs_date) FROM observations o WHERE o.market_id = e.market_id AND o.series = e.series)
            AS silver_date,
        (SELECT max(obs_date) FROM delivered d
            WHERE d.market_id = e.market_id AND d.series = e.series AND rate IS NOT NULL) AS bronze_date
    FROM (SELECT market_id, unnest(['selic', 'ipca']) AS series FROM markets) e
)
SELECT *, (bronze_date - silver_date)::INT AS merge_lag_days,
    (max(silver_date) OVER (PARTITION BY series) - silver_date)::INT AS days_behind
FROM latest_dates
