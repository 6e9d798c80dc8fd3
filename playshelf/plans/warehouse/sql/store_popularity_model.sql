SELECT
    game_id,
    max(value) FILTER (popularity_type = 10) AS store_most_wishlisted_upcoming_score,
    max(value) FILTER (popularity_type = 9) AS store_global_top_sellers_score,
    max(value) FILTER (popularity_type = 8) AS store_total_reviews_score,
    max(value) FILTER (popularity_type = 7) AS store_negative_reviews_score,
    max(value) FILTER (popularity_type = 6) AS store_positive_reviews_score,
    max(value) FILTER (popularity_type = 5) AS store_24h_peak_players_score
FROM popularity_primitives
WHERE external_popularity_source = 1
GROUP BY game_id
