SELECT id, name, cover_url, rating, rating_count, site_url, first_release_date, hypes, load_timestamp
FROM ${games_dashboard}
