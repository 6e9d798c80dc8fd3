WITH listed AS (
    SELECT
        id, platform_id, count(DISTINCT id) OVER () AS total,
        count(*) OVER (PARTITION BY platform_id) / total AS support
    FROM ${game_platforms}
),
sets AS (
    SELECT
        a.platform_id AS platform_a, b.platform_id AS platform_b, NULL::BIGINT AS platform_c,
        a.total, a.support * b.support AS expected
    FROM listed AS a JOIN listed AS b ON b.id = a.id AND b.platform_id > a.platform_id
    UNION ALL
    SELECT a.platform_id, b.platform_id, c.platform_id, a.total, a.support * b.support * c.support
    FROM listed AS a
    JOIN listed AS b ON b.id = a.id AND b.platform_id > a.platform_id
    JOIN listed AS c ON c.id = a.id AND c.platform_id > b.platform_id
)
SELECT
    platform_a, platform_b, platform_c, count(*) AS games,
    count(*) / total AS support, count(*) / total / expected AS lift
FROM sets
GROUP BY platform_a, platform_b, platform_c, total, expected
HAVING count(*) * 200 >= total
