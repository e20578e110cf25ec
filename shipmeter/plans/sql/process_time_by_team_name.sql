SELECT
    teamName, lead_hours AS process_time_hour,
    id, title, author, url, createdAt, mergedAt, additions, deletions, firstCommittedAt, number,
    repository, baseRefName, headRefName, reviews, labelNames
FROM bridged
WHERE is_human
