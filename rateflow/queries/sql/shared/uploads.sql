-- The uploads that are data (`uploads`), and the last of them for each path (`latest`).
uploads AS (SELECT * FROM landing_files WHERE NOT regexp_matches(file_path, '(^|/)_')),
latest AS (
    SELECT * FROM uploads
    QUALIFY row_number() OVER (PARTITION BY market_id, file_path ORDER BY uploaded_at DESC, upload_id DESC) = 1
)
