-- Needs `typed`. The rows of markets without a null date.
accepted AS (
    SELECT * FROM typed WHERE market_id NOT IN (SELECT market_id FROM typed WHERE obs_date IS NULL)
)
