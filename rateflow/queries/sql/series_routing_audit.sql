WITH stored_files AS (
    SELECT market_id, source_file, count(*) AS row_count, count(DISTINCT strftime(obs_date, '%Y-%m')) AS month_count
    FROM silver_rates GROUP BY ALL
)
SELECT market_id, source_file,
    CASE WHEN contains(source_file, 'selic') AND contains(source_file, 'ipca') THEN 'both'
        WHEN regexp_matches(source_file, '(selic|ipca)[^/]*$') THEN NULL
        WHEN regexp_matches(source_file, 'selic|ipca') THEN 'folder_only'
        WHEN regexp_matches(source_file, '[sS][eE][lL][iI][cC]|[iI][pP][cC][aA]') THEN 'wrong_case'
        ELSE 'neither' END AS problem,
    row_count, month_count
FROM stored_files WHERE problem IS NOT NULL
