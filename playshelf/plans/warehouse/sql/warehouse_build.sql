SELECT
    'site_popularity_model' AS model, count(*) AS row_count,
    count(DISTINCT game_id) AS game_count, 5 AS column_count,
    5 * count(*) - list_sum(list_value(UNPACK(count(COLUMNS(*)))))::BIGINT AS null_cells,
    coalesce(list_sum(list_value(UNPACK(sum(COLUMNS('_score$'))))), 0) AS score_sum
FROM ${site_popularity_model}
UNION ALL
SELECT
    'store_popularity_model' AS model, count(*) AS row_count,
    count(DISTINCT game_id) AS game_count, 7 AS column_count,
    7 * count(*) - list_sum(list_value(UNPACK(count(COLUMNS(*)))))::BIGINT AS null_cells,
    coalesce(list_sum(list_value(UNPACK(sum(COLUMNS('_score$'))))), 0) AS score_sum
FROM ${store_popularity_model}
UNION ALL
SELECT
    'games_dashboard' AS model, count(*) AS row_count,
    count(DISTINCT id) AS game_count, 31 AS column_count,
    31 * count(*) - list_sum(list_value(UNPACK(count(COLUMNS(*)))))::BIGINT AS null_cells,
    coalesce(list_sum(list_value(UNPACK(sum(COLUMNS('_score$'))))), 0) AS score_sum
FROM ${games_dashboard}
