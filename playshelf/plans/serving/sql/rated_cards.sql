SELECT * FROM ${games_dashboard}
WHERE name IS NOT NULL AND rating BETWEEN 0 AND 100 AND rating_count >= 0
