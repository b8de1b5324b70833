WITH {{bronze}}
SELECT raw_date, count(*) AS row_count, obs_date FROM typed GROUP BY ALL
