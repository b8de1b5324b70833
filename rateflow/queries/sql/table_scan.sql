SELECT market_id, source_file, obs_date, rate FROM silver_rates
