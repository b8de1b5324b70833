WITH {{bronze}},
silver AS (
    SELECT * FROM typed ANTI JOIN (SELECT * FROM typed WHERE obs_date IS NULL) USING (market_id, source_file)
),
{{routed}},
{{gold}},
sizes AS (
    SELECT count(*) AS bronze_rows, count(*) - count(obs_date) AS bad,
        (SELECT count(*) FROM silver) AS silver_rows, (SELECT count(*) FROM gold) AS gold_rows
    FROM typed
),
journal(attempt, stage, status, table_rows, bad_rows) AS (
    SELECT 1, 'bronze', if(bronze_rows = 0, 'failed', 'ok'), bronze_rows, 0 FROM sizes
    UNION ALL
    SELECT 1, 'silver', CASE WHEN bronze_rows = 0 THEN 'blocked' WHEN bad > 0 THEN 'failed' ELSE 'ok' END,
        if(bad > 0, 0, silver_rows), bad FROM sizes
    UNION ALL
    SELECT 1, 'gold', if(bronze_rows = 0 OR bad > 0, 'blocked', 'ok'), if(bad > 0, 0, gold_rows), 0 FROM sizes
    UNION ALL
    SELECT 2, 'bronze', if(bronze_rows = 0, 'failed', 'reused'), bronze_rows, 0 FROM sizes
    UNION ALL
    SELECT 2, 'silver', CASE WHEN bronze_rows = 0 THEN 'blocked' WHEN bad > 0 THEN 'ok' ELSE 'reused' END,
        silver_rows, 0 FROM sizes
    UNION ALL
    SELECT 2, 'gold',
        CASE WHEN bronze_rows = 0 THEN 'blocked' WHEN bad = 0 THEN 'reused' WHEN silver_rows = 0 THEN 'failed'
            ELSE 'ok' END,
        gold_rows, 0 FROM sizes
)
SELECT * FROM journal
