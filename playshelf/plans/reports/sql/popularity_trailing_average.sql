WITH days AS ${daily_scores}
SELECT
    today.*, count(*)::INT AS days_present, avg(recent.score) AS trailing_mean,
    max(recent.score) FILTER (recent.score_date = today.score_date - 1) AS previous_day_score
FROM days AS today JOIN days AS recent USING (game_id, source, popularity_type)
WHERE today.score_date - recent.score_date BETWEEN 0 AND 2
GROUP BY ALL
