-- Per load, source and type: every game's score, in ascending order.
WITH scores AS (
    SELECT load_id, external_popularity_source AS source, popularity_type, game_id, max(value) AS score
    FROM popularity_history
    GROUP BY ALL
)
SELECT load_id, source, popularity_type, list(score ORDER BY score) AS scores
FROM scores
WHERE COLUMNS(*) IS NOT NULL
GROUP BY ALL
ORDER BY load_id, source, popularity_type
