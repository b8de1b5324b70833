WITH {{bronze}},
{{current}}
SELECT * FROM current_rows
