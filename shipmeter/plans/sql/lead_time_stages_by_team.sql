SELECT
    teamName,
    month_start,
    count(*) AS pr_count,
    median((epoch_us(createdAt) - epoch_us(firstCommittedAt)) // 1000000) / 3600
        AS coding_hours_median,
    median((epoch_us(mergedAt) - epoch_us(createdAt)) // 1000000) / 3600 AS open_hours_median,
    count(*) FILTER (firstCommittedAt > createdAt) AS rewritten_count
FROM owned
WHERE is_human
GROUP BY ALL
