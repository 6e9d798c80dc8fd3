SELECT
    strftime(max(load_timestamp), '%Y-%m-%d %H:%M UTC') AS last_updated,
    count(*) AS games_count,
    coalesce(sum(rating_count), 0)::BIGINT AS ratings_count
FROM ${games_dashboard}
