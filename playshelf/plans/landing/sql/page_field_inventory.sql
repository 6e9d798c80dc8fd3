WITH taken AS (
    SELECT resource, item, count(*) OVER (PARTITION BY resource) AS objects
    FROM (SELECT resource, unnest(items) AS item FROM ${page_items})
    WHERE json_type(item) = 'OBJECT'
),
members AS (
    SELECT resource, objects, unnest(json_keys(item)) AS field, unnest(json_type(item, '$.*')) AS type
    FROM taken
),
kinds AS (
    SELECT
        resource, field,
        CASE type WHEN 'BIGINT' THEN 'integer' WHEN 'UBIGINT' THEN 'integer'
                  WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'string'
                  ELSE lower(type) END AS kind,
        count(*) AS occurrences, objects
    FROM members
    GROUP BY ALL
)
SELECT *, count(nullif(kind, 'null')) OVER (PARTITION BY resource, field) > 1 AS mixed
FROM kinds
