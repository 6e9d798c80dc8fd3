SELECT
    ancestor AS game_id, count(*) FILTER (links = 1) AS children, count(*) - 1 AS descendants,
    max(links) AS levels, coalesce(sum(rating_count), 0)::BIGINT AS family_user_ratings,
    coalesce(sum(score), 0) AS family_visits_score
FROM ${ancestor_walks}
JOIN ${current_games} ON id = start
LEFT JOIN ${metric_scores} AS visits ON visits.game_id = start AND popularity_type = 1
GROUP BY ancestor
HAVING count(*) > 1
