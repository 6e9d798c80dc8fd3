WITH days AS ${daily_scores}
SELECT today.*, before.score AS previous_score
FROM days AS today JOIN days AS before USING (game_id, source, popularity_type)
WHERE before.score_date = today.score_date - 1
  AND before.score > 0 AND today.score >= 4 * before.score
