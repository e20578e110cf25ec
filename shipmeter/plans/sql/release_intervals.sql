SELECT
    repo AS repositoryNameWithOwner,
    count(*) AS release_count,
    min(mergedAt) AS first_release_at,
    max(mergedAt) AS last_release_at,
    median(gap // 1000000) / 3600 AS gap_hours_median,
    max(gap // 1000000) / 3600 AS gap_hours_max
FROM (
    SELECT *, epoch_us(mergedAt) - lag(epoch_us(mergedAt)) OVER in_order AS gap
    FROM (SELECT DISTINCT repo, mergedAt FROM facts WHERE is_release)
    WINDOW in_order AS (PARTITION BY repo ORDER BY mergedAt)
)
GROUP BY repo
