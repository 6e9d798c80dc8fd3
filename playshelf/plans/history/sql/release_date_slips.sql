WITH dated AS (
    SELECT *, lag(release_date) OVER (PARTITION BY id ORDER BY updated_at) AS before
    FROM ${game_versions}
    WHERE release_date IS NOT NULL
)
SELECT
    id,
    count(*) FILTER (release_date != before) AS moves,
    count(*) FILTER (release_date > before) AS delays,
    arg_min(release_date, updated_at) AS first_date,
    arg_max(release_date, updated_at) AS last_date,
    (last_date - first_date)::INT AS net_days,
    max(updated_at) FILTER (release_date != before) AS last_moved_at
FROM dated
GROUP BY id
HAVING moves > 0
