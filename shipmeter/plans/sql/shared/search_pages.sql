-- Each saved search page with its JSON document, and its nodes if it is valid.
SELECT
    *,
    CASE WHEN json_valid(body) THEN body END::JSON AS document,
    CASE WHEN json_type(document, '$.search.nodes') = 'ARRAY'
        THEN json_extract(document, '$.search.nodes[*]')
    END AS nodes
FROM pr_search_pages
