WITH facet_names AS (
    SELECT 'genre' AS facet, id AS facet_id, name AS facet_name FROM genres
    UNION ALL
    SELECT 'platform', id, name FROM platforms
)
SELECT id AS game_id, facet, facet_id, min(position)::INT AS position, facet_name
FROM ${array_members}
JOIN ${current_games} USING (id, updated_at)
JOIN facet_names USING (facet, facet_id)
GROUP BY ALL
