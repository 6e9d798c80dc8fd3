-- The distinct listed platforms of each current game.
SELECT DISTINCT id, facet_id AS platform_id
FROM ${array_members} JOIN ${current_games} USING (id, updated_at)
WHERE facet = 'platform' AND facet_id IN (SELECT id FROM platforms)
