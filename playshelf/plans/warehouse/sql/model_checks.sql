WITH dashboard AS ${games_dashboard},
cells AS (
    SELECT 'games_dashboard' AS model, 'id' AS column_name, id::VARCHAR AS cell FROM dashboard
    UNION ALL SELECT 'games_dashboard', 'name', name FROM dashboard
    UNION ALL SELECT 'site_popularity_model', 'game_id', game_id::VARCHAR FROM ${site_popularity_model}
    UNION ALL SELECT 'store_popularity_model', 'game_id', game_id::VARCHAR FROM ${store_popularity_model}
),
tally AS (SELECT *, count(*) AS times FROM cells GROUP BY ALL),
checks (model, column_name, check_name) AS (
    VALUES ('games_dashboard', 'id', 'not_null'), ('games_dashboard', 'id', 'unique'),
           ('games_dashboard', 'name', 'not_null'),
           ('site_popularity_model', 'game_id', 'not_null'),
           ('site_popularity_model', 'game_id', 'unique'),
           ('store_popularity_model', 'game_id', 'not_null'),
           ('store_popularity_model', 'game_id', 'unique')
)
SELECT
    model, column_name, check_name,
    CASE check_name WHEN 'not_null' THEN coalesce(max(times) FILTER (cell IS NULL), 0)
                    ELSE count(cell) FILTER (times > 1) END AS failures,
    failures = 0 AS passed
FROM checks LEFT JOIN tally USING (model, column_name)
GROUP BY model, column_name, check_name
