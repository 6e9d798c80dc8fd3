SELECT 'newest' AS night, * FROM ${published_figures}
UNION ALL
-- The same statement, with its tables shadowed by the last load of the history.
SELECT 'previous' AS night, * FROM (
    WITH games AS (FROM games_history WHERE load_id = (SELECT max(load_id) FROM games_history)),
    popularity_primitives AS (
        FROM popularity_history WHERE load_id = (SELECT max(load_id) FROM popularity_history)
    )
    SELECT * FROM ${published_figures}
)
