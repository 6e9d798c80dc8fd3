WITH placed AS (
    SELECT
        *, count(*) OVER () AS total_games,
        row_number() OVER (
            ORDER BY hypes DESC, id, first_release_date, name, cover_url, site_url NULLS FIRST
        ) AS position
    FROM ${upcoming_cards}
)
SELECT
    position, ((position - 1) % 20 // 4)::INT AS grid_row, ((position - 1) % 4)::INT AS grid_column,
    id, name, cover_url, site_url,
    first_release_date, strftime(first_release_date, '%b %d, %Y') AS release_text, hypes, max_hypes,
    total_games, (total_games + 19) // 20 AS total_pages
FROM placed
WHERE position BETWEEN 1 AND 20
