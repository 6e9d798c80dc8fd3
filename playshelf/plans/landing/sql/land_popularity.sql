SELECT
    id,
    CASE WHEN json_type(item, '$.game_id') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'game_id' AS BIGINT) END AS game_id,
    CASE WHEN json_type(item, '$.popularity_type') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'popularity_type' AS BIGINT) END AS popularity_type,
    CASE WHEN json_type(item, '$.external_popularity_source') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'external_popularity_source' AS BIGINT) END AS external_popularity_source,
    CASE WHEN json_type(item, '$.value') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN (item ->> 'value')::DOUBLE END AS value,
    CASE WHEN json_type(item, '$.calculated_at') LIKE '%BIGINT'
        THEN TRY_CAST(item ->> 'calculated_at' AS BIGINT) END AS calculated_at,
    load_id
FROM ${counted_records}
WHERE resource = 'popularity_primitives'
