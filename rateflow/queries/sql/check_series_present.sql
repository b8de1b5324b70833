WITH read_files AS (SELECT DISTINCT market_id, source_file FROM bronze_rates)
SELECT * FROM (SELECT market_id, unnest(['selic', 'ipca']) AS series FROM markets) e
WHERE NOT EXISTS (SELECT 1 FROM read_files f WHERE f.market_id = e.market_id AND contains(source_file, series))
