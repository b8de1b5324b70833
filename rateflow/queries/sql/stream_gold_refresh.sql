WITH {{bronze}},
{{current}},
observations AS (SELECT * FROM current_rows),
{{gold}}
SELECT * FROM gold
