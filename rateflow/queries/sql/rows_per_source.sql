SELECT market_id, source_file, count(*) AS row_count, count(DISTINCT ingested_at) AS load_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM bronze_rates GROUP BY ALL
