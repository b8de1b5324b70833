WITH {{bronze}},
{{accepted}},
{{merged}}
SELECT * FROM silver
