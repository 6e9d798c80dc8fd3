WITH earlier AS (
    SELECT
        id, count(*) AS size, list_sort(list(DISTINCT content)) AS contents,
        any_value(list_value(*COLUMNS('_score$'))) AS scores
    FROM (SELECT * EXCLUDE (load_timestamp) FROM ${previous_dashboard}) AS content
    GROUP BY id
),
later AS (
    SELECT
        id, count(*) AS size, list_sort(list(DISTINCT content)) AS contents,
        any_value(list_value(*COLUMNS('_score$'))) AS scores
    FROM (SELECT * EXCLUDE (load_timestamp) FROM ${games_dashboard}) AS content
    GROUP BY id
)
SELECT
    id,
    CASE WHEN earlier.size IS NULL THEN 'inserted'
         WHEN later.size IS NULL THEN 'deleted'
         WHEN earlier.contents IS NOT DISTINCT FROM later.contents THEN 'kept'
         ELSE 'replaced' END AS action,
    coalesce(earlier.size, 0) AS old_rows,
    coalesce(later.size, 0) AS new_rows,
    CASE WHEN action IN ('kept', 'replaced')
         THEN earlier.scores IS DISTINCT FROM later.scores END AS scores_changed
FROM earlier FULL JOIN later USING (id)
