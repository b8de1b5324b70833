WITH logged AS (
WITH {{bronze}}
SELECT * FROM typed
),
repaired AS (
WITH texts AS (
    SELECT market_id, raw_date AS sent_date, raw_value AS sent_value, ingested_at, source_file,
        trim(raw_date, ' ') AS day, string_split(day, '/') AS parts
    FROM logged WHERE obs_date IS NULL OR rate IS NULL
),
raw AS (
    SELECT *, replace(regexp_replace(trim(sent_value, ' '), '%$', ''), ',', '.') AS raw_value,
        CASE WHEN regexp_full_match(day, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN concat_ws('/', day[9:10], day[6:7], day[:4])
            WHEN regexp_full_match(day, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                THEN concat_ws('/', lpad(parts[1], 2, '0'), lpad(parts[2], 2, '0'), parts[3]) END AS raw_date
    FROM texts
),
{{typed}}
SELECT market_id, sent_date AS raw_date, sent_value AS raw_value, ingested_at, source_file, obs_date, rate,
    obs_date IS NOT NULL AND rate IS NOT NULL AS is_released
FROM typed
),
accepted AS (
    SELECT * FROM logged WHERE obs_date IS NOT NULL AND rate IS NOT NULL
    UNION ALL BY NAME SELECT * FROM repaired WHERE is_released
),
{{merged}}
SELECT r.*, s.rate AS stored_rate
FROM repaired r
LEFT JOIN (SELECT DISTINCT *, true AS is_released FROM silver) s USING (market_id, source_file, obs_date, is_released)
