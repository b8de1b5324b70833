WITH {{bronze}},
cutoffs AS (SELECT make_date(range, 1, 1) AS known_at FROM range(2021, 2026)),
-- Each pair of cutoff and market passes through the gold formulas as a market of its own.
observations AS (
    SELECT struct_pack(known_at, id := d.market_id) AS market_id, series, obs_date, rate
    FROM delivered d JOIN cutoffs ON epoch_us(ingested_at) < epoch_us(known_at::TIMESTAMP)
    QUALIFY row_number() OVER (
        PARTITION BY known_at, d.market_id, series, obs_date
        ORDER BY ingested_at DESC, source_file DESC, rate DESC NULLS LAST) = 1
),
{{gold}}
SELECT g.market_id.known_at AS known_at, g.market_id.id AS market_id, g.* EXCLUDE (market_id) FROM gold g
