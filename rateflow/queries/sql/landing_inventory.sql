WITH {{uploads}}
SELECT market_id, file_path, string_split(file_path, '/')[-1] AS file_name, strlen(content) AS size_bytes,
    uploaded_at AS modified_at,
    NOT EXISTS (SELECT 1 FROM bronze_rates b WHERE b.market_id = l.market_id AND b.source_file = l.file_path)
        AS is_pending
FROM latest l
