WITH silver AS (SELECT * FROM silver_rates),
{{routed}}
SELECT * FROM observations o
WHERE EXISTS (
    SELECT 1 FROM extract_requests r
    WHERE r.market_id = o.market_id AND r.series = o.series AND o.obs_date BETWEEN r.start_date AND r.end_date)
