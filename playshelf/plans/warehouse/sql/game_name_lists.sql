WITH members AS ${array_members},
genre_lists AS (
    SELECT members.id, string_agg(name, ', ' ORDER BY name) AS names, count(name) AS size
    FROM members JOIN genres ON facet = 'genre' AND facet_id = genres.id
    GROUP BY ALL
),
platform_lists AS (
    SELECT members.id, string_agg(name, ', ' ORDER BY name) AS names, count(name) AS size
    FROM members JOIN platforms ON facet = 'platform' AND facet_id = platforms.id
    GROUP BY ALL
)
SELECT
    id,
    g.names AS genre_names, coalesce(g.size, 0) AS genre_count,
    p.names AS platform_names, coalesce(p.size, 0) AS platform_count
FROM (SELECT DISTINCT id FROM games)
LEFT JOIN genre_lists AS g USING (id)
LEFT JOIN platform_lists AS p USING (id)
