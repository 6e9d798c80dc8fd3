WITH members AS ${array_members},
broken (reference, missing_id, id) AS (
    SELECT 'games.parent_game', parent_game, id FROM games
    WHERE parent_game NOT IN (SELECT id FROM games)
    UNION ALL
    SELECT 'games.game_type', game_type, id FROM games
    WHERE game_type NOT IN (SELECT id FROM game_types)
    UNION ALL
    SELECT 'games.game_status', coalesce(game_status, 0), id FROM games
    WHERE coalesce(game_status, 0) NOT IN (SELECT id FROM game_statuses)
    UNION ALL
    SELECT 'games.genres', facet_id, id FROM members
    WHERE facet = 'genre' AND facet_id NOT IN (SELECT id FROM genres)
    UNION ALL
    SELECT 'games.platforms', facet_id, id FROM members
    WHERE facet = 'platform' AND facet_id NOT IN (SELECT id FROM platforms)
    UNION ALL
    SELECT 'popularity_primitives.game_id', game_id, id FROM popularity_primitives
    WHERE game_id NOT IN (SELECT id FROM games)
    UNION ALL
    SELECT 'popularity_primitives.popularity_type', popularity_type, id FROM popularity_primitives
    WHERE popularity_type NOT IN (SELECT id FROM popularity_types)
    UNION ALL
    SELECT 'popularity_primitives.external_popularity_source', external_popularity_source, id
    FROM popularity_primitives
    WHERE external_popularity_source NOT IN (SELECT id FROM external_game_sources)
)
SELECT reference, missing_id, count(*) AS occurrences, count(DISTINCT id) AS records
FROM broken
WHERE missing_id IS NOT NULL
GROUP BY ALL
