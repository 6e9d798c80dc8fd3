WITH releases AS (
    SELECT
        platform_id, year(release_date)::INT AS release_year,
        count(*) OVER (PARTITION BY id) AS platform_count,
        count(DISTINCT id) OVER (PARTITION BY year(release_date)) AS games_of_year
    FROM ${game_platforms} JOIN ${current_games} USING (id)
    WHERE release_date IS NOT NULL
)
SELECT
    platform_id, release_year, name AS platform_name, count(*) AS games,
    count(*) FILTER (platform_count = 1) AS exclusives,
    sum(count(*)) OVER (PARTITION BY platform_id ORDER BY release_year)::BIGINT AS games_to_date,
    count(*) / games_of_year AS year_share
FROM releases JOIN platforms ON id = platform_id
GROUP BY platform_id, release_year, name, games_of_year
