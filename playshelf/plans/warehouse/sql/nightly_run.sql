-- The dashboard's statement, with its tables shadowed by the newly landed records.
WITH labelled AS (
    SELECT
        resource, id, load_id,
        CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> 'name' END AS name,
        CASE WHEN json_type(item, '$.type') = 'VARCHAR' THEN item ->> 'type' END AS type,
        CASE WHEN json_type(item, '$.status') = 'VARCHAR' THEN item ->> 'status' END AS status
    FROM ${counted_records}
),
new_games AS ${land_games},
games AS (
    FROM new_games WHERE load_id = (SELECT max(load_id) FROM new_games)
    UNION ALL FROM main.games WHERE NOT EXISTS (FROM new_games)
),
new_popularity_primitives AS ${land_popularity},
popularity_primitives AS (
    FROM new_popularity_primitives WHERE load_id = (SELECT max(load_id) FROM new_popularity_primitives)
    UNION ALL FROM main.popularity_primitives WHERE NOT EXISTS (FROM new_popularity_primitives)
),
new_game_types AS (SELECT id, type, load_id FROM labelled WHERE resource = 'game_types'),
game_types AS (
    FROM new_game_types WHERE load_id = (SELECT max(load_id) FROM new_game_types)
    UNION ALL FROM main.game_types WHERE NOT EXISTS (FROM new_game_types)
),
new_game_statuses AS (SELECT id, status, load_id FROM labelled WHERE resource = 'game_statuses'),
game_statuses AS (
    FROM new_game_statuses WHERE load_id = (SELECT max(load_id) FROM new_game_statuses)
    UNION ALL FROM main.game_statuses WHERE NOT EXISTS (FROM new_game_statuses)
),
new_genres AS (SELECT id, name, load_id FROM labelled WHERE resource = 'genres'),
genres AS (
    FROM new_genres WHERE load_id = (SELECT max(load_id) FROM new_genres)
    UNION ALL FROM main.genres WHERE NOT EXISTS (FROM new_genres)
),
new_platforms AS (SELECT id, name, load_id FROM labelled WHERE resource = 'platforms'),
platforms AS (
    FROM new_platforms WHERE load_id = (SELECT max(load_id) FROM new_platforms)
    UNION ALL FROM main.platforms WHERE NOT EXISTS (FROM new_platforms)
)
SELECT * FROM ${games_dashboard}
