-- Every game with itself and each game that its parent links reach, at the first visit.
WITH RECURSIVE nodes AS ${current_games},
walks AS (
    SELECT id AS start, id, parent_game, [id] AS visited FROM nodes
    UNION ALL
    SELECT start, nodes.id, nodes.parent_game, list_append(visited, nodes.id)
    FROM walks JOIN nodes ON nodes.id = walks.parent_game
    WHERE NOT list_contains(visited, nodes.id)
)
SELECT start, id AS ancestor, (len(visited) - 1)::INT AS links FROM walks
