WITH firsts AS ${first_good_pages}
SELECT *
FROM firsts AS page
WHERE NOT EXISTS (
    SELECT 1 FROM firsts AS earlier
    WHERE earlier.crawl_id = page.crawl_id
      AND earlier.page_offset < page.page_offset
      AND len(earlier.items) = 0
)
