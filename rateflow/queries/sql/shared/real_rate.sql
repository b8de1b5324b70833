-- Needs `inputs` with `nominal` and `inflation_rate`. Adds the exact real rate, rounded to 10 and then 4 places.
fractions AS (
    SELECT *, ((nominal - inflation_rate)::DECIMAL(28, 8) * 100000000)::HUGEINT * 100000000 AS above,
        nullif(((100 + inflation_rate) * 10000)::HUGEINT, 0) AS below
    FROM inputs
),
real_rates AS (
    SELECT *, round(
        (sign(above * below) * ((2 * abs(above) + abs(below)) // (2 * abs(below))))::DECIMAL(27, 0) * 0.0000000001,
        4)::DECIMAL(25, 4) AS real_rate
    FROM fractions
)
