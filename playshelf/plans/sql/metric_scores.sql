-- Each game's greatest value on each of the ten metrics, in the newest load.
SELECT popularity_type, game_id, max(value) AS score
FROM popularity_primitives
WHERE game_id IS NOT NULL AND value IS NOT NULL
  AND (external_popularity_source = 121 AND popularity_type BETWEEN 1 AND 4
    OR external_popularity_source = 1 AND popularity_type BETWEEN 5 AND 10)
GROUP BY ALL
