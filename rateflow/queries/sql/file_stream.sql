WITH {{uploads}}
SELECT market_id, file_path, strlen(content) AS size_bytes FROM latest WHERE content <> ''
