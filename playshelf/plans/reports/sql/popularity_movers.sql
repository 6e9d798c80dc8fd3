WITH earlier AS (
    SELECT
        popularity_type, game_id, score AS old_score,
        rank() OVER (PARTITION BY popularity_type ORDER BY score DESC) AS old_rank
    FROM ${past_metric_scores}
    WHERE load_id = (SELECT max(load_id) FROM popularity_history)
),
later AS (
    SELECT
        popularity_type, game_id, score AS new_score,
        rank() OVER (PARTITION BY popularity_type ORDER BY score DESC) AS new_rank
    FROM ${metric_scores}
),
moves AS (
    SELECT *, old_rank - new_rank AS places, if(places > 0, 'up', 'down') AS direction
    FROM earlier JOIN later USING (popularity_type, game_id)
    WHERE old_rank != new_rank
)
SELECT
    popularity_type, direction, row_number() OVER farthest::INT AS position,
    game_id, old_score, new_score, old_rank, new_rank, places
FROM moves
WINDOW farthest AS (PARTITION BY popularity_type, direction ORDER BY abs(places) DESC, game_id)
QUALIFY position <= 20
