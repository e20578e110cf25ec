-- The non-empty lines of the load files in which no line is bad.
SELECT file_id, line_no, line::JSON AS line
FROM pr_load_lines
WHERE line <> '' AND json_valid(line) AND file_id NOT IN (
    SELECT file_id FROM pr_load_lines WHERE line <> '' AND NOT (json_valid(line) AND line LIKE '{%')
    UNION
    SELECT file_id
    FROM line_values
    WHERE NOT CASE
        WHEN path IN ('author', 'repository', 'reviews') THEN kind = 'object'
        WHEN path = 'labelNames' THEN kind = 'array'
        WHEN path IN ('createdAt', 'mergedAt', 'firstCommittedAt') THEN kind = 'timestamp'
        WHEN path IN ('additions', 'deletions', 'number', 'reviews.totalCount') THEN kind = 'bigint'
        WHEN path IN (
            'id', 'title', 'author.login', 'author.typename', 'url', 'repository.nameWithOwner',
            'baseRefName', 'headRefName', 'labelNames[]'
        ) THEN kind IN ('string', 'timestamp')
    END
)
