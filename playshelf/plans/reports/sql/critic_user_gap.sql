WITH gaps AS (
    SELECT
        *, year(release_date)::INT AS release_year, rating - aggregated_rating AS gap,
        if(gap > 0, 'users', 'critics') AS favoured_by
    FROM ${current_games}
    WHERE release_date IS NOT NULL AND rating BETWEEN 0 AND 100 AND rating_count >= 10
      AND aggregated_rating BETWEEN 0 AND 100 AND aggregated_rating_count >= 1
)
SELECT
    release_year, favoured_by, row_number() OVER widest::INT AS position,
    id AS game_id, name, rating, aggregated_rating, gap
FROM gaps
WHERE gap != 0
WINDOW widest AS (PARTITION BY release_year, favoured_by ORDER BY abs(gap) DESC, id)
QUALIFY position <= 5
