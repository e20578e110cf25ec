SELECT
    node ->> '$.name' AS name,
    from_json(node -> '$.repositories', '{"nodes": [{"nameWithOwner": "VARCHAR"}]}') AS repositories
FROM listing_nodes
WHERE json_type(node) = 'OBJECT'
    AND refreshed_at = (SELECT max(refreshed_at) FROM listing_pages WHERE good)
UNION ALL
SELECT * FROM teams WHERE NOT EXISTS (SELECT * FROM listing_pages WHERE good)
