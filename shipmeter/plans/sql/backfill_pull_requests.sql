SELECT * FROM pull_requests
WHERE mergedAt NOT BETWEEN '2024-10-01 00:00:00+00' AND '2025-01-01 00:00:00+00'
UNION ALL
SELECT * EXCLUDE (page_id, position, run_id, fetched_at)
FROM fetched
WHERE mergedAt BETWEEN '2024-10-01 00:00:00+00' AND '2025-01-01 00:00:00+00'
    AND id IS NOT NULL AND starts_with(repository.nameWithOwner, 'vantorel/')
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, page_id, position) DESC) = 1
