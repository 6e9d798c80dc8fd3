WITH dashboard AS ${games_dashboard},
model_keys AS (
    SELECT 'games_dashboard' AS model, id AS game_id, 'id' AS column_name FROM dashboard
    UNION ALL SELECT 'site_popularity_model', game_id, 'game_id' FROM ${site_popularity_model}
    UNION ALL SELECT 'store_popularity_model', game_id, 'game_id' FROM ${store_popularity_model}
)
SELECT *, if(game_id IS NULL, 'not_null', 'unique') AS check_name, count(*) AS failing_rows
FROM model_keys
GROUP BY model, game_id, column_name
HAVING game_id IS NULL OR count(*) > 1
UNION ALL
SELECT 'games_dashboard', id, 'name', 'not_null', count(*) FROM dashboard WHERE name IS NULL GROUP BY id
