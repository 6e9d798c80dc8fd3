WITH cards AS ${rated_cards},
placed AS (
    SELECT *, 'rating_count' AS sort_by, 'asc' AS direction,
        row_number() OVER (ORDER BY rating_count ASC, id, rating) AS position
    FROM cards
    UNION ALL
    SELECT *, 'rating_count' AS sort_by, 'desc' AS direction,
        row_number() OVER (ORDER BY rating_count DESC, id, rating) AS position
    FROM cards
    UNION ALL
    SELECT *, 'rating' AS sort_by, 'asc' AS direction,
        row_number() OVER (ORDER BY rating ASC, id, rating_count) AS position
    FROM cards
    UNION ALL
    SELECT *, 'rating' AS sort_by, 'desc' AS direction,
        row_number() OVER (ORDER BY rating DESC, id, rating_count) AS position
    FROM cards
)
SELECT
    sort_by, direction, position, (position + 19) // 20 AS page,
    ((position - 1) % 20 // 4)::INT AS grid_row, ((position - 1) % 4)::INT AS grid_column,
    id, rating, rating_count
FROM placed
