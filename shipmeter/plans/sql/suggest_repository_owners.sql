WITH people AS (
    SELECT repo, author.login FROM facts WHERE is_human AND author.login IS NOT NULL
), homes AS (
    SELECT login, teamName
    FROM people
    JOIN (SELECT DISTINCT * FROM entries) USING (repo)
    GROUP BY login, teamName
    QUALIFY row_number() OVER (PARTITION BY login ORDER BY count(*) DESC, teamName) = 1
)
SELECT
    repo AS repositoryNameWithOwner,
    sum(count(*)) OVER (PARTITION BY repo)::BIGINT AS pr_count,
    teamName,
    nullif(count(teamName), 0) / pr_count AS team_share
FROM people
ANTI JOIN entries USING (repo)
LEFT JOIN homes USING (login)
GROUP BY repo, teamName
QUALIFY row_number() OVER (PARTITION BY repo ORDER BY count(teamName) DESC, teamName) = 1
