WITH observations AS (SELECT *, 'selic' AS series FROM silver_rates WHERE contains(source_file, 'selic')),
{{levels}}
SELECT market_id, month, interest_8::DECIMAL(14, 8) AS interest FROM levels
