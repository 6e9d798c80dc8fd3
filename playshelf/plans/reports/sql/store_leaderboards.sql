SELECT
    popularity_type,
    row_number() OVER (PARTITION BY popularity_type ORDER BY score DESC, id)::INT AS position,
    game_id, name, rating, score
FROM ${metric_scores} JOIN ${current_games} ON id = game_id
WHERE popularity_type >= 5
QUALIFY position <= 100
