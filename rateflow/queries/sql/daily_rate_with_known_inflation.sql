WITH {{bronze}},
{{stored}},
{{days}},
figures AS (
    SELECT market_id, obs_date, rate, ingested_at FROM delivered WHERE series = 'ipca' AND rate IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY market_id, ingested_at ORDER BY obs_date DESC, rate DESC) = 1
)
SELECT d.market_id, d.obs_date, d.rate, f.obs_date AS inflation_date, f.rate AS inflation_rate, f.ingested_at
FROM days d
LEFT JOIN figures f ON f.market_id = d.market_id AND epoch_us(f.ingested_at) < epoch_us(d.obs_date::TIMESTAMP)
QUALIFY row_number() OVER (PARTITION BY d.market_id, d.obs_date ORDER BY f.obs_date DESC, f.ingested_at DESC) = 1
