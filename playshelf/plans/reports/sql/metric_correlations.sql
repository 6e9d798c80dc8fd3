WITH logs AS (SELECT *, ln(score) AS log FROM ${metric_scores} WHERE score > 0),
measured AS (
    SELECT
        a.popularity_type AS type_a, b.popularity_type AS type_b, count(*) AS shared,
        CASE WHEN count(*) >= 3 AND count(DISTINCT a.log) > 1 AND count(DISTINCT b.log) > 1
             THEN corr(a.log, b.log) END AS correlation
    FROM logs AS a JOIN logs AS b USING (game_id)
    GROUP BY 1, 2
),
pairs AS (SELECT type_a, unnest(range(type_a + 1, 11)) AS type_b FROM range(1, 11) AS types (type_a))
SELECT type_a, type_b, coalesce(shared, 0) AS games, correlation
FROM pairs LEFT JOIN measured USING (type_a, type_b)
