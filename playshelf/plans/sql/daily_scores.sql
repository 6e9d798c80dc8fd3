SELECT game_id, source, popularity_type, score_date, max(value) AS score
FROM ${past_readings}
GROUP BY ALL
