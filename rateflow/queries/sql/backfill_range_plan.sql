WITH {{requests}},
valid AS (SELECT * FROM requests WHERE start_date <= end_date),
-- A range starts on a day whose eve no request covers, and ends on a day whose morrow none covers.
starts AS (
    SELECT DISTINCT market_id, series, start_date FROM valid a WHERE NOT EXISTS (
        SELECT 1 FROM valid b
        WHERE b.market_id = a.market_id AND b.series = a.series AND a.start_date - 1 BETWEEN b.start_date AND b.end_date)
),
ends AS (
    SELECT DISTINCT market_id, series, end_date FROM valid a WHERE NOT EXISTS (
        SELECT 1 FROM valid b
        WHERE b.market_id = a.market_id AND b.series = a.series AND a.end_date + 1 BETWEEN b.start_date AND b.end_date)
),
ranges AS (
    SELECT market_id, series, start_date AS range_start, min(end_date) AS range_end
    FROM starts JOIN ends USING (market_id, series) WHERE end_date >= start_date GROUP BY ALL
)
SELECT *,
    (SELECT count(*) FROM valid v
        WHERE v.market_id = r.market_id AND v.series = r.series AND v.start_date BETWEEN range_start AND range_end)
        AS request_count,
    (SELECT count(DISTINCT obs_date) FROM silver_rates s
        WHERE s.market_id = r.market_id AND contains(source_file, r.series) AND rate IS NOT NULL
            AND obs_date BETWEEN range_start AND range_end) AS stored_dates
FROM ranges r
