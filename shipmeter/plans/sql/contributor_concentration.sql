SELECT
    repo AS repositoryNameWithOwner,
    sum(merges)::BIGINT AS pr_count,
    count(*) AS author_count,
    max(merges) / sum(merges) AS top_author_share,
    count(*) FILTER (2 * (so_far - merges) < total) AS authors_for_half
FROM (
    SELECT
        repo,
        count(*) AS merges,
        sum(merges) OVER (PARTITION BY repo ORDER BY merges DESC, author.login) AS so_far,
        sum(merges) OVER (PARTITION BY repo) AS total
    FROM facts
    WHERE is_human AND author.login IS NOT NULL
    GROUP BY repo, author.login
)
GROUP BY repo
