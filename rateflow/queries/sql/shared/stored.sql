-- The stored rates without nulls: routed (`observations`), per month (`levels`) and months with inflation (`prices`).
silver AS (SELECT * FROM silver_rates WHERE rate IS NOT NULL),
{{routed}},
{{levels}},
prices AS (SELECT market_id, first_day, month, month_no, inflation FROM levels WHERE inflation IS NOT NULL)
