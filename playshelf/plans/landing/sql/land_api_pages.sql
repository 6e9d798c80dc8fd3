WITH reply_counts AS (SELECT resource, load_id, count(*) AS replies FROM api_pages GROUP BY ALL),
page_counts AS (
    SELECT resource, load_id, count(*) AS counted, sum(len(items)) AS elements
    FROM ${counted_pages}
    GROUP BY ALL
),
record_counts AS (
    SELECT resource, load_id, count(*) AS landed, count(DISTINCT id) AS ids
    FROM ${counted_records}
    GROUP BY ALL
)
SELECT
    resource, load_id, replies,
    coalesce(counted, 0) AS pages,
    coalesce(landed, 0) AS records,
    coalesce(ids, 0) AS distinct_ids,
    (coalesce(elements, 0) - coalesce(landed, 0))::BIGINT AS rejected
FROM reply_counts
LEFT JOIN page_counts USING (resource, load_id)
LEFT JOIN record_counts USING (resource, load_id)
