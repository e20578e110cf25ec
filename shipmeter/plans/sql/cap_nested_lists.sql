WITH lists AS (
    SELECT 'commits' AS list_name, 1 AS cap, page_id, position,
        [x ->> '$.commit.authoredDate' FOR x IN json_extract(node, '$.commits.nodes[*]')] AS items
    FROM search_nodes
    UNION ALL
    SELECT 'labels', 100, page_id, position,
        [x ->> '$.name' FOR x IN json_extract(node, '$.labels.nodes[*]')]
    FROM search_nodes
    UNION ALL
    SELECT 'repositories', 100, page_id, position,
        [x ->> '$.nameWithOwner' FOR x IN json_extract(node, '$.repositories.nodes[*]')]
    FROM listing_nodes
)
SELECT list_name, page_id, position, items[:cap] AS kept, items[cap + 1:] AS dropped
FROM lists
WHERE len(items) > cap
