WITH cells AS (
    SELECT DISTINCT *
    FROM (SELECT id, COLUMNS(* EXCLUDE (id, updated_at))::VARCHAR FROM games)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (id))))
),
differences AS (
    SELECT id, string_agg(column_name, ',' ORDER BY column_name) AS names
    FROM (SELECT id, column_name FROM cells GROUP BY ALL HAVING count(*) > 1)
    GROUP BY id
)
SELECT
    id, count(*) AS row_count, count(DISTINCT games) AS versions,
    min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at,
    coalesce(names, '') AS differing_columns
FROM games LEFT JOIN differences USING (id)
GROUP BY id, names
HAVING count(*) > 1
