SELECT
    id,
    CASE WHEN json_type(item, '$.name') = 'VARCHAR' THEN item ->> 'name' END AS name,
    CASE WHEN json_type(item, '$.first_release_date') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'first_release_date' AS BIGINT) END AS first_release_date,
    CASE WHEN json_type(item, '$.created_at') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'created_at' AS BIGINT) END AS created_at,
    CASE WHEN json_type(item, '$.updated_at') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'updated_at' AS BIGINT) END AS updated_at,
    nullif(json_extract(item, '$.cover')::VARCHAR, 'null') AS cover,
    CASE WHEN json_type(item, '$.parent_game') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'parent_game' AS BIGINT) END AS parent_game,
    CASE WHEN json_type(item, '$.url') = 'VARCHAR' THEN item ->> 'url' END AS url,
    CASE WHEN json_type(item, '$.game_type') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'game_type' AS BIGINT) END AS game_type,
    CASE WHEN json_type(item, '$.game_status') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'game_status' AS BIGINT) END AS game_status,
    nullif(json_extract(item, '$.genres')::VARCHAR, 'null') AS genres,
    nullif(json_extract(item, '$.platforms')::VARCHAR, 'null') AS platforms,
    CASE WHEN json_type(item, '$.hypes') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'hypes' AS BIGINT) END AS hypes,
    CASE WHEN json_type(item, '$.rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (item ->> 'rating')::DOUBLE END AS rating,
    CASE WHEN json_type(item, '$.rating_count') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'rating_count' AS BIGINT) END AS rating_count,
    CASE WHEN json_type(item, '$.total_rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (item ->> 'total_rating')::DOUBLE END AS total_rating,
    CASE WHEN json_type(item, '$.total_rating_count') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'total_rating_count' AS BIGINT) END AS total_rating_count,
    CASE WHEN json_type(item, '$.aggregated_rating') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (item ->> 'aggregated_rating')::DOUBLE END AS aggregated_rating,
    CASE WHEN json_type(item, '$.aggregated_rating_count') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'aggregated_rating_count' AS BIGINT) END AS aggregated_rating_count,
    CASE WHEN json_type(item, '$.summary') = 'VARCHAR' THEN item ->> 'summary' END AS summary,
    load_id
FROM ${counted_records}
WHERE resource = 'games'
