SELECT
    external_popularity_source AS source, popularity_type,
    sources.name AS source_name, types.name AS type_name, count(*) AS row_count,
    count(DISTINCT known.id) FILTER (value IS NOT NULL) AS scored_games,
    scored_games / nullif((SELECT count(DISTINCT id) FROM games), 0) AS coverage,
    min(value) AS min_value, max(value) AS max_value, max(calculated_at) AS newest_calculated_at
FROM popularity_primitives
LEFT JOIN (SELECT DISTINCT id FROM games) AS known ON known.id = game_id
LEFT JOIN external_game_sources AS sources ON sources.id = external_popularity_source
LEFT JOIN popularity_types AS types ON types.id = popularity_type
GROUP BY external_popularity_source, popularity_type, sources.name, types.name
