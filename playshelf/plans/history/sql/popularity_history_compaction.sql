SELECT
    id, game_id, popularity_type, external_popularity_source, value, calculated_at,
    make_timestamp(calculated_at * 1000000)::DATE AS calculated_on,
    min(load_id) AS first_load_id, max(load_id) AS last_load_id, count(*) AS copies
FROM popularity_history
GROUP BY ALL
