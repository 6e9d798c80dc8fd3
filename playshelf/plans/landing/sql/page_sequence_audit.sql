WITH firsts AS ${first_good_pages},
crawls AS (
    SELECT
        crawl_id, count(*) AS replies, count(*) - count(items) AS bad_replies,
        max(page_offset) AS last_offset
    FROM ${page_items}
    GROUP BY ALL
),
ended AS (
    SELECT crawls.*, (
        SELECT min(page_offset) FROM firsts WHERE crawl_id = crawls.crawl_id AND len(items) = 0
    ) AS end_offset
    FROM crawls
),
gaps AS (
    SELECT crawl_id, unnest(generate_series(0, coalesce(end_offset, last_offset), 500)) FROM ended
    EXCEPT
    SELECT crawl_id, page_offset FROM firsts
),
audited AS (
    SELECT
        crawl_id, replies, bad_replies, end_offset,
        (SELECT count(*) FROM gaps WHERE crawl_id = ended.crawl_id) AS missing_pages,
        (SELECT count(*) FROM firsts WHERE crawl_id = ended.crawl_id AND page_offset > end_offset)
            AS pages_after_end
    FROM ended
)
SELECT *, end_offset IS NOT NULL AND missing_pages = 0 AS complete FROM audited
