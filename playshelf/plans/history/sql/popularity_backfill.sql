SELECT
    load_id, game_id,
    max(value) FILTER (source = 1 AND type = 10) AS store_most_wishlisted_upcoming_score,
    max(value) FILTER (source = 1 AND type = 9) AS store_global_top_sellers_score,
    max(value) FILTER (source = 1 AND type = 8) AS store_total_reviews_score,
    max(value) FILTER (source = 1 AND type = 7) AS store_negative_reviews_score,
    max(value) FILTER (source = 1 AND type = 6) AS store_positive_reviews_score,
    max(value) FILTER (source = 1 AND type = 5) AS store_24h_peak_players_score,
    max(value) FILTER (source = 121 AND type = 1) AS site_visits_score,
    max(value) FILTER (source = 121 AND type = 2) AS site_playing_score,
    max(value) FILTER (source = 121 AND type = 3) AS site_want_to_play_score,
    max(value) FILTER (source = 121 AND type = 4) AS site_played_score
FROM (
    SELECT *, external_popularity_source AS source, popularity_type AS type FROM popularity_history
)
WHERE source IN (1, 121)
GROUP BY ALL
