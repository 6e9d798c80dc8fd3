WITH rated AS (
    SELECT
        *, (rating * rating_count + avg(rating) OVER () * 10) / (rating_count + 10) AS weighted_rating
    FROM ${current_games}
    WHERE rating BETWEEN 0 AND 100 AND rating_count >= 1
)
SELECT
    genre_id,
    row_number() OVER (PARTITION BY genre_id ORDER BY weighted_rating DESC, id)::INT AS position,
    id AS game_id, name, rating, rating_count, weighted_rating
FROM rated JOIN ${game_genres} USING (id)
QUALIFY position <= 10
