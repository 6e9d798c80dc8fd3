SELECT
    platform_id, date_trunc('month', release_date)::DATE AS release_month,
    count(*) AS games, coalesce(sum(hypes), 0)::BIGINT AS total_hypes,
    first(id ORDER BY hypes DESC NULLS LAST, id) AS top_game_id,
    first(name ORDER BY hypes DESC NULLS LAST, id) AS top_game_name,
    max(hypes) AS top_hypes
FROM ${game_platforms} JOIN ${current_games} USING (id)
WHERE release_date > DATE '2025-04-14'
GROUP BY ALL
