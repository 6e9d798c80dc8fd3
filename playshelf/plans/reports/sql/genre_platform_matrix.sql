WITH cells AS (
    SELECT id, genre_id, platform_id
    FROM ${game_genres} JOIN ${game_platforms} USING (id)
    GROUP BY id, CUBE (genre_id, platform_id)
    UNION ALL
    SELECT NULL, NULL, NULL
)
SELECT
    genre_id, platform_id, count(id) AS games, coalesce(sum(rating_count), 0)::BIGINT AS user_ratings,
    avg(rating) FILTER (rating BETWEEN 0 AND 100) AS mean_rating
FROM cells LEFT JOIN ${current_games} USING (id)
GROUP BY genre_id, platform_id
