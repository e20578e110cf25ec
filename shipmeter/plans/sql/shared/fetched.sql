-- Each node of the valid search pages, as a pull-request row.
SELECT
    page_id,
    position,
    run_id,
    fetched_at,
    node ->> '$.id' AS id,
    node ->> '$.title' AS title,
    CASE WHEN json_type(node, '$.author') = 'OBJECT'
        THEN {'login': node ->> '$.author.login', 'typename': node ->> '$.author.__typename'}
    END AS author,
    node ->> '$.url' AS url,
    try_cast(node ->> '$.createdAt' AS TIMESTAMPTZ) AS createdAt,
    try_cast(node ->> '$.mergedAt' AS TIMESTAMPTZ) AS mergedAt,
    (node ->> '$.additions')::BIGINT AS additions,
    (node ->> '$.deletions')::BIGINT AS deletions,
    try_cast(node ->> '$.commits.nodes[0].commit.authoredDate' AS TIMESTAMPTZ) AS firstCommittedAt,
    (node ->> '$.number')::BIGINT AS number,
    CASE WHEN json_type(node, '$.repository') = 'OBJECT'
        THEN {'nameWithOwner': node ->> '$.repository.nameWithOwner'}
    END AS repository,
    node ->> '$.baseRefName' AS baseRefName,
    node ->> '$.headRefName' AS headRefName,
    CASE WHEN json_type(node, '$.reviews') = 'OBJECT'
        THEN {'totalCount': (node ->> '$.reviews.totalCount')::BIGINT}
    END AS reviews,
    CASE WHEN json_type(node, '$.labels.nodes') = 'ARRAY'
        THEN [item ->> '$.name' FOR item IN json_extract(node, '$.labels.nodes[*]')]
    END AS labelNames
FROM search_nodes
