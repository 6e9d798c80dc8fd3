SELECT
    game_id,
    max(value) FILTER (popularity_type = 1) AS site_visits_score,
    max(value) FILTER (popularity_type = 2) AS site_playing_score,
    max(value) FILTER (popularity_type = 3) AS site_want_to_play_score,
    max(value) FILTER (popularity_type = 4) AS site_played_score
FROM popularity_primitives
WHERE external_popularity_source = 121
GROUP BY game_id
