-- The runs of expected dates that a stored series lacks.
{{stored}},
present AS (
    SELECT DISTINCT market_id, series, if(series = 'ipca', date_trunc('month', obs_date)::DATE, obs_date) AS day
    FROM observations
),
calendar AS (
    SELECT market_id, series, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM present GROUP BY market_id, series
),
expected AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.market_id, series ORDER BY day) AS place
    FROM calendar c LEFT JOIN markets m USING (market_id)
    WHERE if(series = 'ipca', dayofmonth(day) = 1, isodow(day) <= 5 AND NOT EXISTS (
        SELECT 1 FROM holidays h WHERE h.calendar_code = m.calendar_code AND h.holiday_date = c.day))
),
absent AS (
    SELECT *, place - row_number() OVER (PARTITION BY market_id, series ORDER BY day) AS run
    FROM expected ANTI JOIN present USING (market_id, series, day)
),
gaps AS (
    SELECT market_id, series, min(day) AS gap_start, max(day) AS gap_end, count(*)::INT AS missing_count
    FROM absent GROUP BY market_id, series, run
)
