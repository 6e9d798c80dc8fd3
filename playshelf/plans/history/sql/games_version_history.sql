WITH starts AS (
    SELECT *, {'name': name, 'date': first_release_date, 'status': game_status_id} AS tracked
    FROM ${game_versions}
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY id ORDER BY updated_at)
)
SELECT
    id, row_number() OVER timeline::INT AS period_number,
    updated_at AS valid_from, lead(updated_at) OVER timeline AS valid_to,
    valid_to IS NULL AS is_current, name, first_release_date, game_status_id
FROM starts
WINDOW timeline AS (PARTITION BY id ORDER BY updated_at)
