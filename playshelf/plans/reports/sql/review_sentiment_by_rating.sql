WITH scores AS ${metric_scores}
SELECT
    least(floor(rating)::INT // 10 * 10, 90) AS rating_band, count(*) AS games,
    avg(p.score / (p.score + n.score)) AS mean_approval,
    median(p.score / (p.score + n.score)) AS median_approval,
    sum(p.score) / sum(p.score + n.score) AS pooled_approval
FROM ${current_games}
JOIN scores AS p ON p.game_id = id AND p.popularity_type = 6
JOIN scores AS n ON n.game_id = id AND n.popularity_type = 7
WHERE rating BETWEEN 0 AND 100 AND least(p.score, n.score) >= 0 AND greatest(p.score, n.score) > 0
GROUP BY ALL
