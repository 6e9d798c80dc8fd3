-- The rows of genre_suggestion without the suggestion.
SELECT
    id AS game_id,
    CASE WHEN id NOT IN (SELECT id FROM ${game_genres}) THEN 'unlabelled'
         WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS split
FROM ${current_games}
WHERE summary IS NOT NULL
