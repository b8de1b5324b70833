SELECT market_id, count(*) AS row_count FROM silver_rates GROUP BY market_id
