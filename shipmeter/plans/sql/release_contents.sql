WITH releases AS (
    SELECT *, lag(released_at) OVER (PARTITION BY name ORDER BY released_at) AS previous
    FROM (SELECT DISTINCT repo AS name, mergedAt AS released_at FROM facts WHERE is_release)
)
SELECT
    name AS repositoryNameWithOwner,
    released_at,
    count(id) AS change_count,
    coalesce(sum(additions + deletions), 0)::BIGINT AS changed_lines,
    count(DISTINCT author.login) AS author_count
FROM releases
LEFT JOIN (SELECT * FROM facts WHERE NOT is_release)
    ON repo = name AND mergedAt > coalesce(previous, '-infinity') AND mergedAt <= released_at
GROUP BY ALL
