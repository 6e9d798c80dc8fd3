SELECT
    source, popularity_type, score_date, count(*) AS readings, count(DISTINCT game_id) AS games,
    sum(value) AS value_sum, max(value) AS max_value
FROM ${past_readings}
GROUP BY ALL
