SELECT
    repo AS repositoryNameWithOwner,
    count(*) AS row_count,
    count(*) - count(DISTINCT id) AS repeated_rows,
    count(*) - count(author.typename) AS no_author_type,
    count(*) - count(firstCommittedAt) AS no_first_commit,
    count(*) FILTER (firstCommittedAt > mergedAt) AS negative_lead_time,
    count(*) FILTER (epoch_us(mergedAt) - epoch_us(firstCommittedAt) > 365 * 86400000000)
        AS lead_time_over_year,
    count(*) FILTER (len(labelNames) >= 100) AS labels_at_limit
FROM facts
GROUP BY repo
