WITH {{uploads}},
files AS (
    SELECT *, if(uploaded_at < TIMESTAMPTZ '2025-02-15 00:00:00+00', 1, 2) AS run_no FROM uploads
    QUALIFY row_number() OVER (
        PARTITION BY market_id, file_path ORDER BY run_no, uploaded_at DESC, upload_id DESC) = 1
),
{{payloads}}
SELECT market_id, source_file, raw_date, raw_value, run_no FROM landed
