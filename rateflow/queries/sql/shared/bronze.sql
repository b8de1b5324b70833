raw AS (SELECT * FROM bronze_rates),
{{typed}}
