WITH moments AS (
    SELECT game_id, source, popularity_type, calculated_at, score_date, max(value) AS value
    FROM ${past_readings}
    GROUP BY ALL
)
SELECT
    game_id, source, popularity_type, calculated_at, value, updated_at AS version_updated_at,
    game_status_id, hypes, (release_date - score_date)::INT AS days_to_release
FROM moments ASOF LEFT JOIN ${game_versions} ON game_id = id AND calculated_at >= updated_at
