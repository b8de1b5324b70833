WITH {{folder}}
SELECT market_id, file_path, status, if(status = 'malformed', 0, len(elements)) AS record_count,
    record_count > 0 AS passed
FROM payloads
