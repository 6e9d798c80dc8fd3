SELECT genre_id, window_start, count(*) AS readings, sum(value) AS value_sum, max(value) AS max_value
FROM (
    SELECT genre_id, value, score_date - unnest([0, 1, 2]) AS window_start
    FROM ${past_readings} JOIN ${game_genres} ON id = game_id
    WHERE source = 121 AND popularity_type = 1
)
GROUP BY ALL
