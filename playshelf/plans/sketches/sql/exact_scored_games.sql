-- Per source and load: the rows, their different games, and those of all loads so far.
WITH scored AS (
    SELECT external_popularity_source AS source, load_id, game_id
    FROM popularity_history
    WHERE game_id IS NOT NULL AND source IS NOT NULL AND value IS NOT NULL
),
loads AS (
    SELECT source, load_id, count(*) AS row_count, count(DISTINCT game_id) AS games
    FROM scored
    GROUP BY ALL
)
SELECT *, (
    SELECT count(DISTINCT game_id) FROM scored WHERE source = loads.source AND load_id <= loads.load_id
) AS games_to_date
FROM loads
ORDER BY source, load_id
