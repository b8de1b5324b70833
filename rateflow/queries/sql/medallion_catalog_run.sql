WITH {{uploads}},
files AS (
    SELECT *, if(uploaded_at < TIMESTAMPTZ '2025-02-15 00:00:00+00', 1, 2) AS run_no FROM uploads
    QUALIFY row_number() OVER (
        PARTITION BY market_id, file_path ORDER BY run_no, uploaded_at DESC, upload_id DESC) = 1
),
{{payloads}},
first_load AS (
WITH raw AS (SELECT * FROM landed WHERE run_no = 1),
{{typed}},
{{accepted}}
SELECT market_id, source_file, obs_date, rate FROM accepted
),
second_load AS (
WITH raw AS (SELECT *, run_no AS ingested_at FROM landed),
silver_rates AS (SELECT * FROM first_load),
{{typed}},
{{accepted}},
{{merged}}
SELECT * FROM silver WHERE EXISTS (FROM first_load)
UNION ALL SELECT market_id, source_file, obs_date, rate FROM accepted WHERE NOT EXISTS (FROM first_load)
),
-- Each pair of run and market passes through the gold formulas as a market of its own.
silver AS (
    SELECT * REPLACE (struct_pack(run_no := 1, id := market_id) AS market_id) FROM first_load
    UNION ALL SELECT * REPLACE (struct_pack(run_no := 2, id := market_id) AS market_id) FROM second_load
),
{{routed}},
{{gold}}
SELECT g.market_id.run_no AS run_no, g.market_id.id AS market_id, g.* EXCLUDE (market_id) FROM gold g
