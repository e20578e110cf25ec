WITH loaded AS (
    SELECT * EXCLUDE (file_id, line_no) FROM loaded_rows
)
SELECT * FROM (SELECT * FROM pull_requests UNION ALL SELECT * FROM loaded)
WHERE mergedAt IS NULL
    OR mergedAt NOT BETWEEN '2023-06-01 12:00:00+00' AND '2023-07-10 00:00:00+00'
    AND mergedAt NOT BETWEEN '2024-07-15 12:00:00+00' AND '2024-10-08 00:00:00+00'
UNION ALL
SELECT * FROM pull_requests_reindex
WHERE mergedAt BETWEEN '2024-07-15 12:00:00+00' AND '2024-10-08 00:00:00+00'
UNION ALL
SELECT * FROM loaded
