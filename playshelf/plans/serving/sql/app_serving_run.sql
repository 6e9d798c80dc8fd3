WITH days AS (SELECT unnest([DATE '2025-04-14', DATE '2025-04-15']) AS today),
cards AS (
    SELECT
        today, 'popular' AS view_name, id, name, cover_url, site_url, rating, rating_count,
        unnest(['rating_count', 'rating']) AS sort_by
    FROM ${rated_cards}, days
    UNION ALL BY NAME
    SELECT
        today, 'upcoming' AS view_name, id, name, cover_url, site_url, hypes, first_release_date,
        unnest(['hypes', 'first_release_date']) AS sort_by
    FROM ${upcoming_cards} JOIN days ON first_release_date > today
),
keyed AS (
    SELECT
        *, unnest(['asc', 'desc']) AS direction,
        row(
            if(sort_by = 'rating_count', rating_count, NULL), if(sort_by = 'rating', rating, NULL),
            if(sort_by = 'hypes', hypes, NULL),
            if(sort_by = 'first_release_date', first_release_date, NULL)
        ) AS sort_value
    FROM cards
),
placed AS (
    SELECT
        *, count(*) OVER ordering AS total_games,
        row_number() OVER (
            ordering ORDER BY
                if(direction = 'asc', sort_value, NULL), if(direction = 'desc', sort_value, NULL) DESC,
                id, rating_count, rating, hypes, first_release_date, name, cover_url,
                site_url NULLS FIRST
        ) AS position
    FROM keyed
    WINDOW ordering AS (PARTITION BY today, view_name, sort_by, direction)
)
SELECT
    today, view_name, sort_by, direction, position, (position + 19) // 20 AS page,
    id, name, cover_url, site_url, printf('%.1f', rating) AS rating_text, rating_count,
    strftime(first_release_date, '%b %d, %Y') AS release_text, hypes,
    total_games, (total_games + 19) // 20 AS total_pages
FROM placed
WHERE page IN (1, total_pages)
