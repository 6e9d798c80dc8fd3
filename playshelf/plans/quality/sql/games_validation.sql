WITH judged AS (
    SELECT id, updated_at, concat_ws(
        ',',
        CASE WHEN NOT json_valid(cover) THEN 'cover' WHEN json_type(cover) != 'OBJECT' THEN 'cover' END,
        CASE WHEN NOT json_valid(genres) THEN 'genres'
             WHEN json_type(genres) != 'ARRAY' THEN 'genres'
             WHEN NOT list_has_all(['BIGINT', 'UBIGINT'], json_type(genres, '$[*]'))
             THEN 'genres' END,
        CASE WHEN NOT regexp_full_match(load_id, '[0-9]+\.[0-9]+') THEN 'load_id' END,
        CASE WHEN name IS NULL OR regexp_full_match(name, ' *') THEN 'name' END,
        CASE WHEN hypes < 0 OR rating_count < 0 OR total_rating_count < 0
               OR aggregated_rating_count < 0 THEN 'negative_count' END,
        CASE WHEN NOT json_valid(platforms) THEN 'platforms'
             WHEN json_type(platforms) != 'ARRAY' THEN 'platforms'
             WHEN NOT list_has_all(['BIGINT', 'UBIGINT'], json_type(platforms, '$[*]'))
             THEN 'platforms' END,
        CASE WHEN least(rating, total_rating, aggregated_rating) < 0
               OR greatest(rating, total_rating, aggregated_rating) > 100 THEN 'rating_range' END
    ) AS reasons
    FROM games
)
SELECT id, updated_at, reasons, count(*) AS copies FROM judged WHERE reasons != '' GROUP BY ALL
