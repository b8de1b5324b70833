WITH {{bronze}}
SELECT * FROM typed WHERE obs_date IS NULL
