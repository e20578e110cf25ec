-- Each node of the valid team pages, as JSON.
SELECT
    page_id,
    refreshed_at,
    good,
    (generate_subscripts(nodes, 1) - 1)::INTEGER AS position,
    unnest(nodes) AS node
FROM listing_pages
