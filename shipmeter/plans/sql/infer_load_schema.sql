SELECT
    file_id,
    path,
    CASE
        WHEN count(DISTINCT kind) = 1 THEN min(kind)
        WHEN bool_and(kind IN ('bigint', 'double')) THEN 'double'
        ELSE 'string'
    END AS field_type,
    count(DISTINCT line_no) AS line_count,
    file_id = min(file_id) OVER (PARTITION BY path) AS is_new
FROM line_values
WHERE kind NOT IN ('object', 'array')
GROUP BY file_id, path
