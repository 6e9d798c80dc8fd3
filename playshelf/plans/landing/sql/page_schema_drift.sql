WITH declared AS (
    SELECT
        resource, column_name AS field,
        CASE WHEN column_name IN ('cover', 'genres', 'platforms') THEN 'json'
             WHEN data_type = 'VARCHAR' THEN 'string'
             ELSE lower(data_type) END AS declared_as
    FROM information_schema.columns JOIN ${resource_names} ON table_name = resource
    WHERE column_name != 'load_id'
),
inventory AS (FROM ${page_field_inventory}),
expected AS (FROM declared SEMI JOIN inventory USING (resource))
SELECT
    resource, field, declared_as, kind,
    CASE WHEN declared_as IS NULL THEN 'new_field' WHEN kind IS NULL THEN 'never_sent'
         ELSE 'wrong_kind' END AS finding,
    coalesce(occurrences, 0) AS occurrences, occurrences / objects AS share
FROM inventory FULL JOIN expected USING (resource, field)
WHERE finding != 'wrong_kind' OR (
    declared_as != 'json' AND kind != 'null' AND declared_as || ' from ' || kind NOT IN (
        'bigint from integer', 'double from integer', 'double from float', 'string from string'
    )
)
UNION ALL
SELECT DISTINCT resource, NULL, NULL, NULL, 'no_records', 0, NULL
FROM declared ANTI JOIN inventory USING (resource)
