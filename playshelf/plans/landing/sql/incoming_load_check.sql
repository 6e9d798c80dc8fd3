WITH held AS (SELECT resource, list(DISTINCT id) AS held_ids FROM ${held_ids} GROUP BY ALL),
loads AS (
    SELECT resource, load_id, count(*) AS row_count, list(DISTINCT id) AS ids
    FROM ${counted_records}
    GROUP BY ALL
),
pairs AS (
    SELECT
        resource, load_id, coalesce(row_count, 0) AS row_count, coalesce(ids, []) AS ids,
        coalesce(held_ids, []) AS earlier
    FROM (SELECT DISTINCT resource, load_id FROM api_pages)
    LEFT JOIN loads USING (resource, load_id)
    LEFT JOIN held USING (resource)
)
SELECT
    resource AS table_name, load_id, row_count, len(ids) AS distinct_ids,
    len(ids) - len(list_intersect(ids, earlier)) AS new_ids,
    len(earlier) - len(list_intersect(ids, earlier)) AS dropped_ids,
    5 * len(ids) < 4 * len(earlier) AS shrunk
FROM pairs
