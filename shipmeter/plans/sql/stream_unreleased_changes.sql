SELECT
    repo AS repositoryNameWithOwner,
    last_release_at,
    count(DISTINCT id) FILTER (waiting) AS waiting_count,
    min(mergedAt) FILTER (waiting) AS oldest_waiting_at
FROM (
    SELECT
        *,
        max(mergedAt) FILTER (is_release) OVER (PARTITION BY repo) AS last_release_at,
        coalesce(mergedAt > last_release_at, true) AS waiting
    FROM facts
)
GROUP BY ALL
