WITH {{uploads}},
files AS (SELECT * FROM uploads),
{{payloads}},
records AS (
    SELECT upload_id, market_id, uploaded_at, unnest(elements) AS record FROM payloads WHERE status <> 'malformed'
),
fields AS (
    SELECT *, unnest(json_keys(record)) AS field_name, unnest(json_type(record, '$.*')) AS kind FROM records
)
SELECT field_name,
    CASE WHEN kind = 'VARCHAR' THEN 'string' WHEN kind IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        ELSE lower(kind) END AS json_type,
    count(*) AS record_count, count(DISTINCT upload_id) AS upload_count, count(DISTINCT market_id) AS market_count,
    min(uploaded_at) AS first_uploaded_at,
    field_name IN ('data', 'valor') AND kind IN ('VARCHAR', 'NULL') AS is_declared
FROM fields GROUP BY ALL
