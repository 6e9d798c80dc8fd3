WITH data_files AS (
    SELECT
        *, split_part(object_path, '/', 2) AS folder,
        regexp_extract(split_part(object_path, '/', 3), '^[0-9]+\.[0-9]+') AS load_id
    FROM landed_files
    WHERE regexp_full_match(object_path, 'landing/[^/]+/[0-9]+\.[0-9]+\.[^/]+\.parquet')
)
SELECT
    folder, load_id, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    min(modified_at) AS first_modified, max(modified_at) AS last_modified,
    last(object_path ORDER BY modified_at, object_path) AS newest_path,
    total_bytes - last(size_bytes ORDER BY modified_at, object_path) AS bytes_outside_newest,
    row_number() OVER (PARTITION BY folder ORDER BY load_id DESC)::INT AS load_rank
FROM data_files
GROUP BY folder, load_id
