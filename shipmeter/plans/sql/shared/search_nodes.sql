-- Each node of the valid search pages, as JSON.
SELECT
    page_id,
    run_id,
    fetched_at,
    (generate_subscripts(nodes, 1) - 1)::INTEGER AS position,
    unnest(nodes) AS node
FROM search_pages
