-- The rows of rating_prediction without the prediction.
WITH rated AS (
    SELECT id, CASE WHEN rating BETWEEN 0 AND 100 THEN rating END AS actual_rating
    FROM ${current_games}
)
SELECT
    id AS game_id,
    CASE WHEN actual_rating IS NULL THEN 'unrated' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split,
    actual_rating
FROM rated
