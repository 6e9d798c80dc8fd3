-- The rows of popularity_forecast without the forecast.
WITH past AS (
    SELECT game_id, popularity_type, arg_max(score, load_id) AS last_score
    FROM ${past_metric_scores}
    WHERE popularity_type <= 4 AND score > 0
    GROUP BY ALL
)
SELECT past.*, CASE WHEN score > 0 THEN score END AS actual_score
FROM past LEFT JOIN ${metric_scores} USING (game_id, popularity_type)
