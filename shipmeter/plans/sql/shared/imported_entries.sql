-- The repository entries of the team table once the newest good listing is imported.
SELECT
    node ->> '$.name' AS teamName,
    unnest(json_extract(node, '$.repositories.nodes[*]')) ->> '$.nameWithOwner' AS repo
FROM listing_nodes
WHERE refreshed_at = (SELECT max(refreshed_at) FROM listing_pages WHERE good)
UNION ALL
SELECT * FROM entries WHERE NOT EXISTS (SELECT * FROM listing_pages WHERE good)
