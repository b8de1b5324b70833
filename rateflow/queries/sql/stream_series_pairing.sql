WITH interest AS (
    SELECT DISTINCT market_id, ingested_at AS interest_at FROM bronze_rates WHERE contains(source_file, 'selic')
),
inflation AS (
    SELECT DISTINCT market_id, ingested_at AS inflation_at FROM bronze_rates WHERE contains(source_file, 'ipca')
)
SELECT coalesce(a.market_id, b.market_id) AS market_id, interest_at, inflation_at,
    CASE WHEN inflation_at IS NULL THEN 'interest_only' WHEN interest_at IS NULL THEN 'inflation_only'
        ELSE 'paired' END AS status
FROM interest a
FULL JOIN inflation b
    ON a.market_id = b.market_id AND abs(epoch_us(interest_at) - epoch_us(inflation_at)) <= 3600000000
