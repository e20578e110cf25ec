SELECT * FROM pull_requests
WHERE mergedAt NOT BETWEEN '2024-07-15 12:00:00+00' AND '2024-10-08 00:00:00+00'
UNION ALL
SELECT * FROM pull_requests_reindex
WHERE mergedAt BETWEEN '2024-07-15 12:00:00+00' AND '2024-10-08 00:00:00+00'
