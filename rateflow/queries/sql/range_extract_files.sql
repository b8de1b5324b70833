WITH {{requests}},
records AS (
    SELECT request_id, obs_date, max(rate) AS rate
    FROM requests r JOIN silver_rates s USING (market_id)
    WHERE contains(source_file, series) AND rate IS NOT NULL AND obs_date BETWEEN start_date AND end_date GROUP BY ALL
)
SELECT request_id, (row_number() OVER (PARTITION BY request_id ORDER BY obs_date))::INT AS record_no,
    strftime(obs_date, '%d/%m/%Y') AS raw_date, rate::VARCHAR AS raw_value
FROM records
