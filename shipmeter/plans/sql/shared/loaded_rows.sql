-- The accepted lines as pull-request rows.
SELECT file_id, line_no, unnest(from_json(line, '{
    "id": "VARCHAR", "title": "VARCHAR", "author": {"login": "VARCHAR", "typename": "VARCHAR"},
    "url": "VARCHAR", "createdAt": "TIMESTAMPTZ", "mergedAt": "TIMESTAMPTZ",
    "additions": "BIGINT", "deletions": "BIGINT", "firstCommittedAt": "TIMESTAMPTZ",
    "number": "BIGINT", "repository": {"nameWithOwner": "VARCHAR"}, "baseRefName": "VARCHAR",
    "headRefName": "VARCHAR", "reviews": {"totalCount": "BIGINT"}, "labelNames": ["VARCHAR"]
}'))
FROM accepted_lines
