-- The integer elements of the genres and platforms arrays of every games row.
WITH arrays AS (
    SELECT id, updated_at, 'genre' AS facet, genres AS text FROM games
    UNION ALL
    SELECT id, updated_at, 'platform', platforms FROM games
),
parsed AS (
    SELECT *, CASE WHEN json_valid(text) THEN json_extract(text, '$[*]') END AS items FROM arrays
),
members AS (
    SELECT id, updated_at, facet, unnest(items) AS item, generate_subscripts(items, 1) AS position
    FROM parsed
)
SELECT id, updated_at, facet, position, TRY_CAST(item::VARCHAR AS BIGINT) AS facet_id
FROM members
WHERE json_type(item) IN ('BIGINT', 'UBIGINT') AND facet_id IS NOT NULL
