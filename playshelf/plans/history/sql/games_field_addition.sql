WITH combined AS (
    SELECT COLUMNS(*)::VARCHAR FROM (FROM games_history UNION ALL BY NAME FROM games)
)
SELECT
    load_id, column_name, count(*) AS row_count, count(cell) AS filled_rows,
    count(DISTINCT cell) AS distinct_values, column_name = 'summary' AS added
FROM combined UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_id))))
GROUP BY ALL
