SELECT
    id, updated_at, name, first_release_date, game_status, hypes, rating, rating_count,
    min(load_id) OVER game AS first_load_id, max(load_id) OVER game AS last_load_id
FROM games_history
WINDOW game AS (PARTITION BY id)
QUALIFY row_number() OVER (game ORDER BY updated_at DESC, load_id DESC) = 1
