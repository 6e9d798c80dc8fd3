WITH ends AS (
    SELECT start AS game_id, id AS root_id, name, links, parent_game
    FROM ${ancestor_walks} JOIN ${current_games} ON id = ancestor
    WHERE parent_game IS NULL OR parent_game NOT IN (SELECT id FROM games)
)
SELECT
    game_id, root_id, name AS root_name, links AS depth,
    if(root_id IS NULL, 'loop', if(parent_game IS NULL, 'rooted', 'dangling')) AS outcome
FROM (SELECT DISTINCT id AS game_id FROM games) LEFT JOIN ends USING (game_id)
