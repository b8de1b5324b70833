WITH {{gaps}},
days AS (SELECT *, unnest(generate_series(gap_start, gap_end, INTERVAL 1 DAY))::DATE AS day FROM gaps)
SELECT DISTINCT * EXCLUDE (day) FROM days d
WHERE NOT EXISTS (
    SELECT 1 FROM extract_requests r
    WHERE r.market_id = d.market_id AND r.series = d.series AND d.day BETWEEN r.start_date AND r.end_date)
