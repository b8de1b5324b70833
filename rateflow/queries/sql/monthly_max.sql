WITH {{highest}}
SELECT * FROM highest
