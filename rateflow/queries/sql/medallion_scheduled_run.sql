WITH {{folder}},
raw AS (
    SELECT market_id, raw_date, raw_value, ingested_at, source_file FROM bronze_rates
    UNION ALL
    SELECT market_id, raw_date, raw_value, now(), source_file
    FROM landed ANTI JOIN bronze_rates USING (market_id, source_file)
),
{{typed}},
{{accepted}},
{{merged}},
{{routed}},
{{gold}}
SELECT * FROM gold
