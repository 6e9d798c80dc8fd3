-- The distinct listed genres of each current game.
SELECT DISTINCT id, facet_id AS genre_id
FROM ${array_members} JOIN ${current_games} USING (id, updated_at)
WHERE facet = 'genre' AND facet_id IN (SELECT id FROM genres)
