WITH {{bronze}},
{{matched}}
SELECT * FROM matched
