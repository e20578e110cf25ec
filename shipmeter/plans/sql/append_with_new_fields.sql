SELECT id, mergedAt, reviews.totalCount FROM pull_requests
UNION ALL BY NAME
SELECT
    line ->> '$.id' AS id,
    (line ->> '$.mergedAt')::TIMESTAMPTZ AS mergedAt,
    (line ->> '$.reviews.totalCount')::BIGINT AS totalCount,
    (line ->> '$.reviews.approvedCount')::BIGINT AS approvedCount,
    (line ->> '$.changedFiles')::BIGINT AS changedFiles,
    (line ->> '$.updatedAt')::TIMESTAMPTZ AS updatedAt,
    (line ->> '$.locked')::BOOLEAN AS locked,
    (line ->> '$.coverageDelta')::DOUBLE AS coverageDelta
FROM accepted_lines
