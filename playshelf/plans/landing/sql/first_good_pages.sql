SELECT *
FROM ${page_items}
WHERE items IS NOT NULL
QUALIFY page_id = min(page_id) OVER (PARTITION BY crawl_id, page_offset)
