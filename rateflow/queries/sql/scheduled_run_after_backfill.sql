WITH records AS (
WITH {{uploads}},
files AS (
    SELECT *, uploaded_at < TIMESTAMPTZ '2025-03-01 00:00:00+00' AS is_backfill FROM uploads
    QUALIFY row_number() OVER (
        PARTITION BY market_id, file_path, is_backfill ORDER BY uploaded_at DESC, upload_id DESC) = 1
),
{{payloads}}
SELECT * FROM landed
),
backfilled AS (
WITH raw AS (SELECT * FROM records WHERE is_backfill),
{{typed}}
SELECT market_id, series, obs_date, rate FROM delivered d
WHERE EXISTS (
    SELECT 1 FROM extract_requests r
    WHERE r.market_id = d.market_id AND r.series = d.series AND d.obs_date BETWEEN r.start_date AND r.end_date)
QUALIFY row_number() OVER (
    PARTITION BY market_id, series, obs_date ORDER BY uploaded_at DESC, source_file DESC, rate DESC NULLS LAST) = 1
),
regular AS (
WITH raw AS (
    SELECT market_id, raw_date, raw_value, ingested_at, source_file FROM bronze_rates
    UNION ALL
    SELECT market_id, raw_date, raw_value, now(), source_file FROM records
    ANTI JOIN bronze_rates USING (market_id, source_file)
    ANTI JOIN (SELECT market_id, source_file FROM records WHERE is_backfill) USING (market_id, source_file)
),
{{typed}},
{{accepted}},
{{merged}},
{{routed}}
SELECT market_id, series, obs_date, rate FROM observations
),
observations AS (
    SELECT * FROM backfilled UNION ALL SELECT * FROM regular ANTI JOIN backfilled USING (market_id, series, obs_date)
),
{{gold}}
SELECT * FROM gold
