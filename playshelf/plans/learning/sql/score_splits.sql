-- The rows of missing_score_estimates without the estimate.
WITH scores AS (FROM ${metric_scores} WHERE score > 0),
cells AS (SELECT game_id, unnest(range(1, 11)) AS popularity_type FROM (SELECT DISTINCT game_id FROM scores))
SELECT
    game_id, popularity_type,
    CASE WHEN score IS NULL THEN 'missing'
         WHEN (game_id::HUGEINT + popularity_type) % 10 = 0 THEN 'test' ELSE 'train' END AS split,
    score AS actual_score
FROM cells LEFT JOIN scores USING (game_id, popularity_type)
