WITH stored AS (
WITH {{bronze}},
{{current}}
SELECT market_id, series, obs_date, rate FROM current_rows
),
loaded AS (
WITH {{folder}},
raw AS (SELECT * FROM landed),
{{typed}}
SELECT market_id, series, obs_date, rate FROM delivered d
WHERE EXISTS (
    SELECT 1 FROM extract_requests r
    WHERE r.market_id = d.market_id AND r.series = d.series AND d.obs_date BETWEEN r.start_date AND r.end_date)
QUALIFY row_number() OVER (
    PARTITION BY market_id, series, obs_date ORDER BY uploaded_at DESC, source_file DESC, rate DESC NULLS LAST) = 1
),
observations AS (
    SELECT * FROM loaded UNION ALL SELECT * FROM stored ANTI JOIN loaded USING (market_id, series, obs_date)
),
{{gold}}
SELECT * FROM gold
