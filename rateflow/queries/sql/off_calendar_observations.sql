WITH {{stored}},
checked AS (
    SELECT market_id, source_file, obs_date,
        CASE WHEN series = 'ipca' THEN if(day(obs_date) > 1, 'not_first_of_month', NULL)
            WHEN isodow(obs_date) > 5 THEN 'weekend'
            WHEN EXISTS (SELECT 1 FROM holidays h WHERE h.calendar_code = m.calendar_code AND holiday_date = obs_date)
                THEN 'holiday' END AS problem
    FROM observations LEFT JOIN markets m USING (market_id)
)
SELECT market_id, source_file, problem, count(DISTINCT obs_date)::INT AS date_count, min(obs_date) AS first_date,
    max(obs_date) AS last_date
FROM checked WHERE problem IS NOT NULL GROUP BY ALL
