WITH rules (host, path, verdict) AS (
  VALUES ('org', '/', 'allow'), ('example.org', '/es/', 'block'), ('example.org', '/en/1', 'block'),
         ('com', '/fr/', 'allow'), ('com', '/de/', 'block')
), parts AS (
  SELECT page_id,
         translate(coalesce(regexp_extract(url, '://([^/?#]*)', 1), ''),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
  FROM pages
)
SELECT p.page_id, p.host, p.path, best.rule, coalesce(best.verdict, 'allow') AS verdict
FROM parts p
LEFT JOIN LATERAL (
  SELECT r.host || r.path AS rule, r.verdict
  FROM rules r
  WHERE ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
  ORDER BY length(r.host || r.path) DESC
  LIMIT 1
) best ON true
