-- The distinct complete readings of the history, with their UTC date.
SELECT DISTINCT
    game_id, external_popularity_source AS source, popularity_type, value, calculated_at,
    make_timestamp(calculated_at * 1000000)::DATE AS score_date
FROM popularity_history
WHERE game_id IS NOT NULL AND external_popularity_source IS NOT NULL
  AND popularity_type IS NOT NULL AND value IS NOT NULL AND calculated_at IS NOT NULL
