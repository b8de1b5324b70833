WITH files AS (SELECT * FROM landing_files),
{{payloads}}
SELECT upload_id, raw_date, raw_value FROM landed WHERE status <> 'malformed'
