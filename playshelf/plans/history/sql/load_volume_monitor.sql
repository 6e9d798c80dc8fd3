WITH loads AS (
    SELECT table_name, load_id, count(*) AS row_count, list(DISTINCT id) AS ids
    FROM (
        SELECT 'games_history' AS table_name, load_id, id FROM games_history
        UNION ALL
        SELECT 'popularity_history', load_id, id FROM popularity_history
    )
    GROUP BY ALL
),
paired AS (
    SELECT *, lag(ids, 1, []) OVER (PARTITION BY table_name ORDER BY load_id) AS before FROM loads
)
SELECT
    table_name, load_id, row_count, len(ids) AS distinct_ids,
    list_unique(ids || before)::BIGINT - len(before) AS new_ids,
    list_unique(ids || before)::BIGINT - len(ids) AS dropped_ids,
    5 * len(ids) < 4 * len(before) AS shrunk
FROM paired
