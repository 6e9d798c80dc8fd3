WITH kept AS (
    SELECT *, [
        TRY_CAST(item ->> 'id' AS BIGINT) FOR item IN items
        IF json_type(item, '$.id') IN ('BIGINT', 'UBIGINT')
    ] AS ids
    FROM ${first_good_pages}
)
SELECT
    crawl_id, page_offset, page_id, resource, load_id,
    list_count(ids) AS records, list_min(ids) AS min_id, list_max(ids) AS max_id
FROM kept
