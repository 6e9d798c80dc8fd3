SELECT
    *,
    CASE WHEN model = 'games_dashboard' THEN
        (SELECT max(load_timestamp) FROM ${games_dashboard})
    END AS last_loaded
FROM ${warehouse_build}
