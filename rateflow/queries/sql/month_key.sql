SELECT market_id, strftime(obs_date, '%Y-%m') AS month, count(*) AS row_count FROM silver_rates GROUP BY ALL
