-- Every non-null value, at any depth, of the load lines that are JSON objects.
SELECT
    file_id,
    line_no,
    regexp_replace(tree.fullkey[3:], '\[\d+\]', '[]', 'g') AS path,
    CASE
        WHEN tree.type IN ('BIGINT', 'UBIGINT') THEN 'bigint'
        WHEN tree.type <> 'VARCHAR' THEN lower(tree.type)
        WHEN regexp_full_match(tree.atom ->> '$', '[\d-]{10}T[\d:.]{8,}(Z|[+-][\d:]+)')
            THEN 'timestamp'
        ELSE 'string'
    END AS kind
FROM pr_load_lines, json_tree(CASE WHEN json_valid(line) AND line LIKE '{%' THEN line END) AS tree
WHERE tree.type <> 'NULL'
