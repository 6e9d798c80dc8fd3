WITH newest AS (
    SELECT resource, id, item
    FROM ${counted_records} SEMI JOIN ${resource_names} USING (resource)
    QUALIFY load_id = max(load_id) OVER (PARTITION BY resource)
),
members AS (
    SELECT
        resource AS table_name, id,
        unnest(json_keys(item)) AS field, unnest(json_extract(item, '$.*')) AS member
    FROM newest
),
declared AS (SELECT table_name, column_name AS field FROM information_schema.columns),
filled AS (
    SELECT *, json_type(member) AS kind, member ->> '$' AS text
    FROM members ANTI JOIN declared USING (table_name, field)
    WHERE json_type(member) != 'NULL'
),
typed AS (
    SELECT
        *,
        CASE WHEN bool_and(kind = 'BOOLEAN') OVER same THEN 'boolean'
             WHEN bool_and(kind LIKE '%BIGINT' AND TRY_CAST(text AS BIGINT) IS NOT NULL) OVER same
                 THEN 'bigint'
             WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) OVER same THEN 'double'
             WHEN bool_and(kind = 'VARCHAR') OVER same THEN 'string'
             ELSE 'json' END AS data_type
    FROM filled
    WINDOW same AS (PARTITION BY table_name, field)
)
SELECT
    table_name, id, field, data_type,
    CASE WHEN data_type = 'boolean' THEN text::BOOLEAN END AS boolean_value,
    CASE WHEN data_type = 'bigint' THEN text::BIGINT END AS bigint_value,
    CASE WHEN data_type = 'double' THEN text::DOUBLE END AS double_value,
    CASE WHEN data_type = 'string' THEN text END AS string_value,
    CASE WHEN data_type = 'json' THEN member::VARCHAR END AS json_value
FROM typed
