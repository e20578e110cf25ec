-- The distinct named pairs of team and repository in each good listing.
SELECT DISTINCT *
FROM (
    SELECT
        refreshed_at,
        node ->> '$.name' AS teamName,
        unnest(node ->> '$.repositories.nodes[*].nameWithOwner') AS repo
    FROM listing_nodes
    WHERE good
)
WHERE teamName IS NOT NULL AND repo IS NOT NULL
