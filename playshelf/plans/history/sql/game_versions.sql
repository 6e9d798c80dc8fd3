-- Each version of a game as the latest load brought it.
SELECT
    *, coalesce(game_status, 0) AS game_status_id,
    make_timestamp(first_release_date * 1000000)::DATE AS release_date
FROM games_history
QUALIFY row_number() OVER (PARTITION BY id, updated_at ORDER BY load_id DESC) = 1
