SELECT
    date,
    teamName,
    count(DISTINCT author.login) FILTER (is_human) AS active_developers,
    count(*) FILTER (is_release) AS deploy_count,
    deploy_count / nullif(active_developers, 0) AS deploys_per_developer
FROM calendar
JOIN owned ON merge_day BETWEEN date - 28 AND date
WHERE date <= DATE '2024-12-31'
GROUP BY date, teamName
