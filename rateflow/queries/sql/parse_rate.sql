WITH {{bronze}}
SELECT raw_value, count(*) AS row_count, rate FROM typed GROUP BY ALL
