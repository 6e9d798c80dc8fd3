SELECT
    popularity_type, game_id, score,
    rank() OVER (metric ORDER BY score DESC) AS score_rank,
    cume_dist() OVER (metric ORDER BY score) AS percentile,
    score / sum(score) OVER metric AS share,
    sum(score) OVER (metric ORDER BY score DESC) / sum(score) OVER metric AS cumulative_share
FROM ${metric_scores}
WHERE popularity_type >= 5 AND score > 0
WINDOW metric AS (PARTITION BY popularity_type)
