SELECT *, max(hypes) OVER () AS max_hypes
FROM ${games_dashboard}
WHERE first_release_date > DATE '2025-04-14'
QUALIFY name IS NOT NULL AND hypes >= 0
