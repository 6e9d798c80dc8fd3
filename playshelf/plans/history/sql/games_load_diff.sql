WITH earlier AS (
    SELECT id, updated_at, to_json(games_history) AS content
    FROM games_history
    WHERE load_id = (SELECT max(load_id) FROM games_history)
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
),
later AS (SELECT id, updated_at, to_json(game) AS content FROM ${current_games} AS game),
compared AS (
    SELECT
        id, earlier.updated_at AS old_updated_at, later.updated_at AS new_updated_at,
        [
            name FOR name IN list_sort(json_keys(earlier.content))
            IF name NOT IN ('updated_at', 'load_id')
                AND (earlier.content ->> name) IS DISTINCT FROM (later.content ->> name)
        ] AS differing
    FROM earlier FULL JOIN later USING (id)
)
SELECT
    id,
    CASE WHEN old_updated_at IS NULL THEN 'added'
         WHEN new_updated_at IS NULL THEN 'removed'
         ELSE 'changed' END AS change,
    CASE WHEN change = 'changed' THEN array_to_string(differing, ',') END AS changed_columns,
    old_updated_at, new_updated_at
FROM compared
WHERE change != 'changed' OR len(differing) > 0
