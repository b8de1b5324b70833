SELECT DISTINCT market_id, source_file,
    contains(source_file, 'selic') AS is_interest, contains(source_file, 'ipca') AS is_inflation
FROM silver_rates
