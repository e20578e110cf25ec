WITH replaced AS (
    SELECT * FROM pull_requests
    WHERE mergedAt BETWEEN '2024-07-15 12:00:00+00' AND '2024-10-08 00:00:00+00'
), reloaded AS (
    SELECT * FROM pull_requests_reindex
    WHERE mergedAt BETWEEN '2024-07-15 12:00:00+00' AND '2024-10-08 00:00:00+00'
), differences AS (
    SELECT id, false AS is_added FROM (SELECT * FROM replaced EXCEPT ALL SELECT * FROM reloaded)
    UNION ALL
    SELECT id, true FROM (SELECT * FROM reloaded EXCEPT ALL SELECT * FROM replaced)
)
SELECT
    id,
    CASE WHEN bool_and(is_added) THEN 'added' WHEN bool_or(is_added) THEN 'edited' ELSE 'removed' END
        AS change,
    count(*) FILTER (NOT is_added) AS rows_removed,
    count(*) FILTER (is_added) AS rows_added
FROM differences
GROUP BY id
