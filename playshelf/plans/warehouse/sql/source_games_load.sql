SELECT
    id, name, first_release_date, created_at, updated_at,
    CASE WHEN json_type(parsed, '$.id') LIKE '%BIGINT'
        THEN TRY_CAST(parsed ->> 'id' AS BIGINT) END AS cover_id,
    CASE WHEN json_type(parsed, '$.image_id') = 'VARCHAR'
        THEN parsed ->> 'image_id' END AS cover_image_id,
    CASE WHEN json_type(parsed, '$.url') = 'VARCHAR' THEN parsed ->> 'url' END AS cover_thumb_url,
    * EXCLUDE (id, name, first_release_date, created_at, updated_at, cover, parsed)
FROM (SELECT *, CASE WHEN json_valid(cover) THEN cover END AS parsed FROM games)
