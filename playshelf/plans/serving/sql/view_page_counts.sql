WITH settings AS (
    SELECT min_rating::INT AS min_rating, unnest([0, 10, 100, 1000]) AS min_count
    FROM generate_series(0, 100, 10) AS ratings (min_rating)
)
SELECT
    min_rating, min_count, count(id) AS total_games,
    greatest((total_games + 19) // 20, 1) AS total_pages,
    least(total_pages, 5) AS reached_page,
    least(total_games - 20 * (reached_page - 1), 20) AS cards_shown
FROM settings LEFT JOIN ${rated_cards} ON rating >= min_rating AND rating_count >= min_count
GROUP BY min_rating, min_count
