WITH {{gaps}}
SELECT * FROM gaps
