WITH RECURSIVE marked AS (
    SELECT
        id, release_date,
        nullif(trim(regexp_replace(lower_name, '[ \t\n\r]+', ' ', 'g'), ' '), '') AS title,
        nullif(cover_image_id, '') AS image_id
    FROM ${current_games}
    JOIN (SELECT DISTINCT id, updated_at, cover_image_id FROM ${source_games_load})
        USING (id, updated_at)
    LEFT JOIN ${lower_names} USING (name)
),
linked AS (
    SELECT a.id, b.id AS other FROM marked AS a JOIN marked AS b USING (title, release_date)
    UNION
    SELECT a.id, b.id FROM marked AS a JOIN marked AS b USING (image_id)
),
connected AS (
    SELECT id, other FROM linked
    UNION
    SELECT connected.id, linked.other FROM connected JOIN linked ON linked.id = connected.other
)
SELECT id AS game_id, min(other) AS group_id, count(*) AS group_size
FROM connected
GROUP BY id
HAVING count(*) > 1
