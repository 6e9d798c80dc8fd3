WITH genre_sets AS (SELECT id, list(genre_id ORDER BY genre_id) AS ids FROM ${game_genres} GROUP BY id),
shelved AS (SELECT * FROM genre_sets JOIN ${game_platforms} USING (id)),
related AS (
    SELECT a.id AS game_id, b.id AS related_id, count(*)::INT AS shared_platforms
    FROM shelved AS a JOIN shelved AS b USING (ids, platform_id)
    WHERE a.id != b.id
    GROUP BY ALL
)
SELECT
    game_id, row_number() OVER most_rated::INT AS position,
    related_id, rating_count AS related_rating_count, shared_platforms
FROM related JOIN ${current_games} ON id = related_id
WINDOW most_rated AS (PARTITION BY game_id ORDER BY rating_count DESC NULLS LAST, related_id)
QUALIFY position <= 5
