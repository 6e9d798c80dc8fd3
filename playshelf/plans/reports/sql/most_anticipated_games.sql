WITH scores AS ${metric_scores},
ranked AS (
    SELECT
        id, name, hypes, wanted.score AS want_to_play_score, wished.score AS wishlist_score,
        rank() OVER (ORDER BY hypes DESC NULLS LAST)
            + rank() OVER (ORDER BY wanted.score DESC NULLS LAST)
            + rank() OVER (ORDER BY wished.score DESC NULLS LAST) AS rank_sum
    FROM ${current_games}
    LEFT JOIN scores AS wanted ON wanted.game_id = id AND wanted.popularity_type = 3
    LEFT JOIN scores AS wished ON wished.game_id = id AND wished.popularity_type = 10
    WHERE release_date > DATE '2025-04-14'
)
SELECT id AS game_id, row_number() OVER (ORDER BY rank_sum, id) AS position, * EXCLUDE (id)
FROM ranked
