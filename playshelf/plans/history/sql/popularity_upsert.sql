WITH both_sides AS (
    SELECT *, external_popularity_source AS source, false AS incoming FROM popularity_history
    UNION ALL
    SELECT *, external_popularity_source, true FROM popularity_primitives
)
SELECT
    game_id, source, popularity_type, value, calculated_at,
    CASE WHEN bool_and(incoming) OVER series THEN 'inserted'
         WHEN incoming THEN 'updated'
         ELSE 'kept' END AS action
FROM both_sides
WHERE game_id IS NOT NULL AND source IS NOT NULL AND popularity_type IS NOT NULL AND value IS NOT NULL
WINDOW series AS (PARTITION BY game_id, source, popularity_type)
QUALIFY row_number() OVER (series ORDER BY calculated_at DESC NULLS LAST, value DESC, incoming) = 1
