WITH totals AS (SELECT count(*) AS row_count, count(COLUMNS(*)) FROM ${games_dashboard})
SELECT
    column_name, if(column_name = 'platform_names', 'undocumented', 'ok') AS state,
    filled_rows, row_count - filled_rows AS null_rows
FROM (UNPIVOT totals ON COLUMNS(* EXCLUDE (row_count)) INTO NAME column_name VALUE filled_rows)
UNION ALL
SELECT 'paltform_names', 'not_built', NULL, NULL
