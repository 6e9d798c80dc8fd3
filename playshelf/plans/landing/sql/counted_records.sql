-- The objects with an integer id on counted pages.
SELECT resource, load_id, item, TRY_CAST(item ->> 'id' AS BIGINT) AS id
FROM (SELECT resource, load_id, unnest(items) AS item FROM ${counted_pages})
WHERE json_type(item, '$.id') IN ('BIGINT', 'UBIGINT') AND id IS NOT NULL
