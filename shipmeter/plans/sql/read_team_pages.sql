SELECT
    page_id,
    refreshed_at,
    position AS team_position,
    node ->> '$.name' AS teamName,
    (generate_subscripts(items, 1) - 1)::INTEGER AS repository_position,
    unnest(items) ->> '$.nameWithOwner' AS repositoryNameWithOwner
FROM (SELECT *, json_extract(node, '$.repositories.nodes[*]') AS items FROM listing_nodes)
