WITH {{uploads}},
stored_files AS (SELECT DISTINCT market_id, source_file FROM silver_rates),
flags AS (
    SELECT market_id, series,
        EXISTS (SELECT 1 FROM uploads u WHERE u.market_id = e.market_id AND contains(file_path, series)) AS is_landed,
        EXISTS (SELECT 1 FROM stored_files s WHERE s.market_id = e.market_id AND contains(source_file, series))
            AS is_stored
    FROM (SELECT market_id, unnest(['selic', 'ipca']) AS series FROM markets) e
)
SELECT * FROM flags WHERE NOT is_landed OR NOT is_stored
