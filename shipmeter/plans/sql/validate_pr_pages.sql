SELECT
    page_id,
    CASE
        WHEN coalesce(body, '') = '' THEN 'no_body'
        WHEN NOT json_valid(body) THEN 'malformed'
        WHEN nodes IS NOT NULL THEN 'ok'
        WHEN json_type(document, '$.errors') <> 'NULL' THEN 'api_error'
        ELSE 'wrong_shape'
    END AS status,
    len(nodes) AS node_count,
    len(nodes) - coalesce(usable, 0) AS unusable_nodes,
    CASE WHEN nodes IS NOT NULL
        THEN (document ->> '$.search.pageInfo.hasNextPage')::BOOLEAN
    END AS has_next_page
FROM search_pages
LEFT JOIN (
    SELECT page_id, count(*) AS usable
    FROM fetched
    WHERE id IS NOT NULL AND mergedAt IS NOT NULL
    GROUP BY page_id
) USING (page_id)
