WITH placed AS (
    SELECT
        *, count(*) OVER () AS total_games,
        row_number() OVER (
            ORDER BY rating_count DESC, id, rating, name, cover_url, site_url NULLS FIRST
        ) AS position
    FROM ${rated_cards}
)
SELECT
    position, ((position - 1) % 20 // 4)::INT AS grid_row, ((position - 1) % 4)::INT AS grid_column,
    id, name, cover_url, site_url,
    rating, printf('%.1f', rating) AS rating_text, rating_count,
    total_games, (total_games + 19) // 20 AS total_pages
FROM placed
WHERE position BETWEEN 1 AND 20
