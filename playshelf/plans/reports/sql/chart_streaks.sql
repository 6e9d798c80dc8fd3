WITH loads AS (
    SELECT load_id, row_number() OVER (ORDER BY load_id) AS number
    FROM popularity_history
    GROUP BY load_id
),
charts AS (
    SELECT *, row_number() OVER chart AS position
    FROM ${past_metric_scores}
    WINDOW chart AS (PARTITION BY load_id, popularity_type ORDER BY score DESC, game_id)
    QUALIFY position <= 100
),
entries AS (
    SELECT *, number - 1 IS DISTINCT FROM lag(number) OVER game AS enters
    FROM charts JOIN loads USING (load_id)
    WINDOW game AS (PARTITION BY popularity_type, game_id ORDER BY number)
),
runs AS (
    SELECT *, sum(enters::INT) OVER (PARTITION BY popularity_type, game_id ORDER BY number) AS run
    FROM entries
)
SELECT
    popularity_type, game_id, min(load_id) AS first_load_id, max(load_id) AS last_load_id,
    count(*)::INT AS loads, min(position)::INT AS best_position,
    max(load_id) = (SELECT max(load_id) FROM popularity_history) AS ongoing
FROM runs
GROUP BY popularity_type, game_id, run
