SELECT
    month_start,
    count(*) AS organisation_count,
    count(*) FILTER (owners = 0) AS unattributed,
    sum(if(owners > 1, owners - 1, 0))::BIGINT AS shared_extra,
    sum(matches - owners)::BIGINT AS repeat_extra,
    sum(matches)::BIGINT AS team_total
FROM (
    SELECT n, month_start, count(teamName) AS matches, count(DISTINCT teamName) AS owners
    FROM (SELECT row_number() OVER () AS n, month_start, repo FROM facts WHERE is_human)
    LEFT JOIN (SELECT * FROM entries JOIN teams_to_show USING (teamName)) USING (repo)
    GROUP BY ALL
)
GROUP BY month_start
