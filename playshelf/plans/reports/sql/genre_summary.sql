WITH members AS (
    SELECT
        genre_id, id AS game, release_date, score,
        CASE WHEN rating BETWEEN 0 AND 100 THEN rating END AS valid_rating
    FROM ${game_genres}
    JOIN ${current_games} USING (id)
    LEFT JOIN ${metric_scores} ON game_id = id AND popularity_type = 1
)
SELECT
    id AS genre_id, name AS genre_name, count(game) AS games, count(valid_rating) AS rated_games,
    avg(valid_rating) AS mean_rating, median(valid_rating) AS median_rating,
    count(*) FILTER (release_date > DATE '2025-04-14') AS upcoming_games,
    coalesce(sum(score), 0) AS visits_score
FROM genres LEFT JOIN members ON members.genre_id = id
GROUP BY id, name
