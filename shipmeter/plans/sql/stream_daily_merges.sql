SELECT
    merge_day AS date,
    repo AS repositoryNameWithOwner,
    count(DISTINCT id) AS pr_count,
    count(DISTINCT id) FILTER (is_human) AS human_count
FROM facts
GROUP BY ALL
