highest AS (
    SELECT market_id, strftime(obs_date, '%Y-%m') AS month, max(rate) AS inflation
    FROM silver_rates WHERE contains(source_file, 'ipca') GROUP BY ALL
)
