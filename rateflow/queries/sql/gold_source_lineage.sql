WITH routed AS (
WITH silver AS (SELECT * FROM silver_rates),
{{routed}}
SELECT *, strftime(obs_date, '%Y-%m') AS month FROM observations
),
files AS (SELECT market_id, month, series, source_file, count(rate) AS rate_count FROM routed GROUP BY ALL),
-- The rows of a figure pass through the monthly formulas as a market of their own: whole, and less each file.
observations AS (
    SELECT struct_pack(id := market_id, series, omitted) AS market_id, series, obs_date, rate
    FROM routed JOIN (
        SELECT market_id, month, series, source_file AS omitted FROM files
        UNION SELECT market_id, month, series, NULL FROM files
    ) USING (market_id, month, series)
    WHERE source_file IS DISTINCT FROM omitted
),
{{levels}},
figures AS (
    SELECT l.market_id.id AS market_id, month, l.market_id.series AS series, l.market_id.omitted AS omitted,
        coalesce(round(interest_8, 4), inflation)::DECIMAL(11, 4) AS figure
    FROM levels l
)
SELECT f.*, coalesce(whole.figure, 0)::DECIMAL(11, 4) AS gold_rate, rest.figure AS rate_without
FROM files f
JOIN (SELECT * FROM figures WHERE omitted IS NULL) whole USING (market_id, month, series)
LEFT JOIN (SELECT *, omitted AS source_file FROM figures) rest USING (market_id, month, series, source_file)
