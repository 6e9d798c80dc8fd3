-- The rows of popularity_segments without the segment.
WITH logs AS (
    SELECT game_id, popularity_type, ln(1 + 1000000 * score) AS coordinate
    FROM ${metric_scores}
    WHERE popularity_type <= 4 AND score > 0
)
SELECT
    game_id,
    sum(if(popularity_type = 1, coordinate, 0)) AS visits,
    sum(if(popularity_type = 2, coordinate, 0)) AS playing,
    sum(if(popularity_type = 3, coordinate, 0)) AS want_to_play,
    sum(if(popularity_type = 4, coordinate, 0)) AS played
FROM logs
GROUP BY game_id
