WITH listed AS (
    SELECT teamName, repo
    FROM listed_pairs
    WHERE refreshed_at = (SELECT max(refreshed_at) FROM listing_pages WHERE good)
), changes AS (
    SELECT *, 'gained' AS change_type FROM (SELECT * FROM listed EXCEPT SELECT * FROM entries)
    UNION ALL
    SELECT *, 'lost' FROM (SELECT * FROM entries EXCEPT SELECT * FROM listed)
)
SELECT
    teamName,
    repo AS repositoryNameWithOwner,
    change_type,
    (SELECT count(*) FROM facts WHERE repo = changes.repo) AS pr_count
FROM changes
WHERE repo IS NOT NULL AND EXISTS (SELECT * FROM listing_pages WHERE good)
