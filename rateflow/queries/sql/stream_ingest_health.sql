WITH {{bronze}}
SELECT coalesce(m.area, 'unknown') AS area, make_timestamp(epoch_us(ingested_at))::DATE AS ingest_date,
    count(*) AS row_count, count(*) FILTER (obs_date IS NULL) AS null_dates, count(*) FILTER (rate IS NULL) AS null_rates
FROM typed LEFT JOIN markets m USING (market_id) GROUP BY 1, 2
