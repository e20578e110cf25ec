SELECT
    repo AS repositoryNameWithOwner,
    coalesce(merges, 0) AS pr_count,
    last_merged_at,
    coalesce(owners, 0) AS owner_count,
    coalesce(shown, 0) AS shown_owner_count,
    CASE
        WHEN shown > 1 THEN 'shared' WHEN shown = 1 THEN 'single' WHEN shown = 0 THEN 'hidden'
        ELSE 'unowned'
    END AS status
FROM (SELECT repo, count(*) AS merges, max(mergedAt) AS last_merged_at FROM facts GROUP BY repo)
FULL JOIN (
    SELECT
        repo,
        count(DISTINCT teamName) AS owners,
        count(DISTINCT teamName) FILTER (teamName IN (SELECT * FROM teams_to_show)) AS shown
    FROM entries
    GROUP BY repo
) USING (repo)
WHERE repo IS NOT NULL
