WITH {{bronze}}
SELECT * FROM typed
