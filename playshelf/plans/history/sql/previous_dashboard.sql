-- The dashboard's statement, with its tables shadowed by the last load of the history.
WITH games AS (FROM games_history WHERE load_id = (SELECT max(load_id) FROM games_history)),
popularity_primitives AS (
    FROM popularity_history WHERE load_id = (SELECT max(load_id) FROM popularity_history)
)
SELECT * FROM ${games_dashboard}
