WITH details AS (
    SELECT
        * REPLACE (make_timestamp(first_release_date * 1000000)::DATE AS first_release_date),
        make_timestamp(TRY_CAST(split_part(load_id, '.', 1) AS BIGINT) * 1000000) AS load_timestamp,
        CASE WHEN cover_image_id IS NULL THEN 'https://www.example.test/no_cover.png'
             ELSE 'https://images.example.test/cover_big/' || cover_image_id || '.jpg'
        END AS cover_url,
        coalesce(game_status, 0) AS game_status_id
    FROM ${source_games_load}
),
scores AS (
    SELECT * FROM ${store_popularity_model} FULL JOIN ${site_popularity_model} USING (game_id)
)
SELECT DISTINCT
    id, name, first_release_date, created_at, load_timestamp, cover_url,
    parent_game AS parent_game_id, url AS site_url, game_type AS game_type_id,
    kind.label AS game_type_name, game_status_id, stage.label AS game_status_name,
    genre_names, platform_names, hypes, COLUMNS('rating'), COLUMNS('_score$')
FROM details
JOIN ${game_name_lists} USING (id)
LEFT JOIN scores ON game_id = id
LEFT JOIN game_types AS kind (code, label) ON kind.code = game_type
LEFT JOIN game_statuses AS stage (code, label) ON stage.code = game_status_id
