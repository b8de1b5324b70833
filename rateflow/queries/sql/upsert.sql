WITH {{bronze}},
accepted AS (SELECT * FROM typed WHERE obs_date IS NOT NULL),
{{merged}}
SELECT * FROM silver
