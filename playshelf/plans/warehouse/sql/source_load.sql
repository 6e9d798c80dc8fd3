WITH landed AS (
    SELECT 'games' AS table_name, id, load_id FROM games
    UNION ALL SELECT 'games', id, load_id FROM games_history
    UNION ALL SELECT 'popularity_primitives', id, load_id FROM popularity_primitives
    UNION ALL SELECT 'popularity_primitives', id, load_id FROM popularity_history
    UNION ALL SELECT 'popularity_types', id, load_id FROM popularity_types
    UNION ALL SELECT 'external_game_sources', id, load_id FROM external_game_sources
    UNION ALL SELECT 'game_statuses', id, load_id FROM game_statuses
    UNION ALL SELECT 'game_types', id, load_id FROM game_types
    UNION ALL SELECT 'genres', id, load_id FROM genres
    UNION ALL SELECT 'platforms', id, load_id FROM platforms
),
newest AS (
    SELECT
        table_name, object_path,
        nullif(regexp_extract(split_part(object_path, '/', -1), '^[0-9]+\.[0-9]+'), '') AS load_id
    FROM unnest([
        'games', 'popularity_primitives', 'popularity_types', 'external_game_sources',
        'game_statuses', 'game_types', 'genres', 'platforms'
    ]) AS wanted (table_name)
    LEFT JOIN landed_files ON starts_with(object_path, 'landing/' || table_name || '/')
    QUALIFY row_number() OVER (
        PARTITION BY table_name ORDER BY modified_at DESC, object_path DESC
    ) = 1
)
SELECT
    table_name, if(object_path IS NULL, 'missing', 'loaded') AS status, object_path, load_id,
    if(object_path IS NULL, NULL, count(id)) AS row_count,
    if(object_path IS NULL, NULL, count(DISTINCT id)) AS distinct_ids
FROM newest LEFT JOIN landed USING (table_name, load_id)
GROUP BY table_name, object_path, load_id
