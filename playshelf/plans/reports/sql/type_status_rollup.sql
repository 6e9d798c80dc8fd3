WITH totals AS (
    SELECT
        ['type_status', 'type', NULL, 'all'][grouping(game_type_id, game_status_id) + 1] AS level,
        game_type_id, game_status_id, count(*) AS games, count(parent_game) AS with_parent,
        count(*) FILTER (release_date > DATE '2025-04-14') AS upcoming_games,
        coalesce(sum(rating_count), 0)::BIGINT AS user_ratings
    FROM (
        SELECT *, game_type AS game_type_id, coalesce(game_status, 0) AS game_status_id
        FROM ${current_games}
    )
    GROUP BY ROLLUP (game_type_id, game_status_id)
)
SELECT
    level, game_type_id, game_status_id, type AS game_type_name, status AS game_status_name,
    games, with_parent, upcoming_games, user_ratings
FROM totals
LEFT JOIN game_types ON game_types.id = game_type_id
LEFT JOIN game_statuses ON game_statuses.id = game_status_id
