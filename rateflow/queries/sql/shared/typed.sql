-- Needs `raw`. Adds the typed columns (`typed`) and repeats each dated row for its series (`delivered`).
typed AS (
    SELECT *,
        CASE WHEN regexp_full_match(raw_date, '[0-9]{2}/[0-9]{2}/[0-9]{4}') AND raw_date NOT LIKE '%0000'
            THEN try_strptime(raw_date, '%d/%m/%Y')::DATE END AS obs_date,
        CASE WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+) *')
            THEN TRY_CAST(raw_value AS DECIMAL(10, 4))
            WHEN regexp_full_match(raw_value, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)[eE][+-]?[0-9]+ *')
            THEN TRY_CAST(round(TRY_CAST(trim(raw_value) AS DECIMAL(38, 24)), 4) AS DECIMAL(10, 4)) END AS rate
    FROM raw
),
delivered AS (
    SELECT * FROM typed JOIN (VALUES ('selic'), ('ipca')) names(series) ON contains(source_file, series)
    WHERE obs_date IS NOT NULL
)
