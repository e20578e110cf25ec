WITH given AS (
    SELECT
        staged,
        id,
        repository.nameWithOwner AS repo,
        reviews.totalCount AS review_count,
        mergedAt BETWEEN '2024-07-01 00:00:00+00' AND '2024-10-01 00:00:00+00' AS in_range
    FROM (
        SELECT false AS staged, * FROM pull_requests
        UNION ALL
        SELECT true, * FROM pull_requests_reindex
    )
), first_try AS (
    SELECT coalesce(avg((id NOT IN (SELECT id FROM given WHERE staged AND in_range))::INTEGER), 0)
        AS share
    FROM (SELECT DISTINCT id FROM given WHERE NOT staged AND in_range)
), after_first AS (
    SELECT given.* FROM given, first_try WHERE staged = (in_range AND share <= 0.05)
), second_try AS (
    SELECT coalesce(avg((id NOT IN (SELECT id FROM given WHERE staged))::INTEGER), 0) AS share
    FROM (SELECT DISTINCT id FROM after_first)
), steps AS (
    SELECT 1 AS step, if(share > 0.05, 'refused', 'promoted') AS outcome, share AS lost_share,
        false AS is_all_staged
    FROM first_try
    UNION ALL
    SELECT 2, if(share > 0.05, 'refused', 'promoted'), share, share <= 0.05 FROM second_try
    UNION ALL
    SELECT 3, 'forced', if(share > 0.05, share, 0), true FROM second_try
    UNION ALL
    SELECT 4, 'undone', NULL, share <= 0.05 FROM second_try
), contents AS (
    SELECT false AS is_all_staged, * FROM after_first
    UNION ALL
    SELECT true, * FROM given WHERE staged
)
SELECT
    step,
    repo AS repositoryNameWithOwner,
    outcome,
    lost_share,
    count(staged) AS row_count,
    coalesce(sum(review_count), 0)::BIGINT AS review_count
FROM (SELECT * FROM steps, (SELECT DISTINCT repo FROM given))
LEFT JOIN contents USING (is_all_staged, repo)
GROUP BY step, repo, outcome, lost_share
