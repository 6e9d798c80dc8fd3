-- Each game's rows in a load and source, and the rows of all games there.
SELECT
    load_id, external_popularity_source AS source, game_id, count(*) AS row_count,
    (sum(count(*)) OVER (PARTITION BY load_id, source))::BIGINT AS total_rows
FROM popularity_history
WHERE game_id IS NOT NULL AND source IS NOT NULL
GROUP BY load_id, source, game_id
