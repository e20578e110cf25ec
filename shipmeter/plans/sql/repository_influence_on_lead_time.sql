WITH timed AS (
    SELECT teamName, month_start, repo, lead_hours FROM owned WHERE is_human
)
SELECT
    teamName,
    month_start,
    own.repo AS repositoryNameWithOwner,
    count(*) FILTER (timed.repo = own.repo) AS pr_count,
    median(lead_hours) AS team_hours_median,
    median(lead_hours) FILTER (timed.repo <> own.repo) AS others_hours_median,
    team_hours_median - others_hours_median AS influence_hours
FROM (SELECT DISTINCT teamName, month_start, repo FROM timed) own
JOIN timed USING (teamName, month_start)
GROUP BY teamName, month_start, own.repo
