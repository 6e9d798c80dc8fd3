WITH cards AS ${upcoming_cards},
placed AS (
    SELECT *, 'hypes' AS sort_by, 'asc' AS direction,
        row_number() OVER (ORDER BY hypes ASC, id, first_release_date) AS position
    FROM cards
    UNION ALL
    SELECT *, 'hypes' AS sort_by, 'desc' AS direction,
        row_number() OVER (ORDER BY hypes DESC, id, first_release_date) AS position
    FROM cards
    UNION ALL
    SELECT *, 'first_release_date' AS sort_by, 'asc' AS direction,
        row_number() OVER (ORDER BY first_release_date ASC, id, hypes) AS position
    FROM cards
    UNION ALL
    SELECT *, 'first_release_date' AS sort_by, 'desc' AS direction,
        row_number() OVER (ORDER BY first_release_date DESC, id, hypes) AS position
    FROM cards
)
SELECT
    sort_by, direction, position, (position + 19) // 20 AS page,
    ((position - 1) % 20 // 4)::INT AS grid_row, ((position - 1) % 4)::INT AS grid_column,
    id, first_release_date, strftime(first_release_date, '%b %d, %Y') AS release_text, hypes
FROM placed
