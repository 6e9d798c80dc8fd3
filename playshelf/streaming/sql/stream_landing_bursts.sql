WITH objects AS (
    SELECT *, split_part(object_path, '/', 2) AS folder
    FROM landed_files
    WHERE regexp_matches(object_path, '^landing/[^/]+/')
),
paused AS (
    SELECT *, epoch_us(modified_at) - lag(epoch_us(modified_at)) OVER arrival AS pause
    FROM objects
    WINDOW arrival AS (PARTITION BY folder ORDER BY modified_at)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 900000000) OVER arrival AS burst
    FROM paused
    WINDOW arrival AS (PARTITION BY folder ORDER BY modified_at)
)
SELECT
    folder, min(modified_at) AS first_modified, max(modified_at) AS last_modified,
    count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
FROM numbered
GROUP BY folder, burst
