WITH {{folder}},
raw AS (SELECT * FROM landed),
{{typed}},
{{accepted}},
silver AS (SELECT * FROM accepted),
{{routed}},
{{gold}}
SELECT * FROM gold
