requests AS (SELECT DISTINCT request_id, market_id, series, start_date, end_date FROM extract_requests)
