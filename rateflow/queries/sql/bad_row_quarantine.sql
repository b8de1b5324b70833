WITH {{bronze}}
SELECT market_id, raw_date, raw_value, ingested_at, source_file,
    CASE WHEN obs_date IS NULL
        THEN if(regexp_full_match(coalesce(raw_date, ''), ' *'), 'missing', 'invalid') END AS date_problem,
    CASE WHEN rate IS NULL
        THEN if(regexp_full_match(coalesce(raw_value, ''), ' *'), 'missing', 'invalid') END AS value_problem
FROM typed WHERE obs_date IS NULL OR rate IS NULL
