-- Every reply with the list of its elements, which is null unless the reply is good.
SELECT
    * EXCLUDE (body),
    CASE WHEN http_status = 200 AND json_valid(body) THEN
        CASE WHEN json_type(body) = 'ARRAY' THEN json_extract(body, '$[*]') END
    END AS items
FROM api_pages
