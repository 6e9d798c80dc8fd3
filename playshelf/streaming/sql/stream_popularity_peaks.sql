SELECT game_id, max(COLUMNS('_score$'))
FROM ${popularity_backfill}
WHERE game_id IS NOT NULL
GROUP BY game_id
