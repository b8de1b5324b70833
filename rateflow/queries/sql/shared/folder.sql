{{uploads}},
files AS (SELECT * FROM latest),
{{payloads}}
