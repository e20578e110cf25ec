SELECT
    date,
    teamName,
    count(*) AS pr_count,
    sum(owned.additions)::BIGINT AS additions,
    sum(owned.deletions)::BIGINT AS deletions,
    median(owned.additions + owned.deletions) AS lines_median,
    avg((reviews.totalCount = 0)::INTEGER) AS unreviewed_share
FROM calendar
JOIN owned ON merge_day BETWEEN date - 28 AND date
WHERE is_human AND date <= (SELECT max(merge_day) FROM owned WHERE is_human)
GROUP BY ALL
