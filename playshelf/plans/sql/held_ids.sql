-- The id and load of every row of the eight resources' tables.
SELECT 'games' AS resource, id, load_id FROM games
UNION ALL SELECT 'popularity_primitives', id, load_id FROM popularity_primitives
UNION ALL SELECT 'popularity_types', id, load_id FROM popularity_types
UNION ALL SELECT 'external_game_sources', id, load_id FROM external_game_sources
UNION ALL SELECT 'game_statuses', id, load_id FROM game_statuses
UNION ALL SELECT 'game_types', id, load_id FROM game_types
UNION ALL SELECT 'genres', id, load_id FROM genres
UNION ALL SELECT 'platforms', id, load_id FROM platforms
