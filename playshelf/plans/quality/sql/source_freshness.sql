WITH dated AS (
    SELECT *, make_timestamp(TRY_CAST(split_part(load_id, '.', 1) AS BIGINT) * 1000000) AS began_at
    FROM ${held_ids}
)
SELECT
    resource AS table_name, count(id) AS row_count, count(id) - count(began_at) AS undated_rows,
    max(began_at) AS loaded_at, (DATE '2025-04-14' - loaded_at::DATE)::INT AS age_days,
    CASE WHEN age_days IS NULL THEN 'unknown' WHEN age_days > 1 THEN 'stale' ELSE 'fresh' END AS state
FROM ${resource_names} LEFT JOIN dated USING (resource)
GROUP BY resource
