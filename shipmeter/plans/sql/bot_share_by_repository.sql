SELECT
    repo AS repositoryNameWithOwner,
    month_start,
    count(*) FILTER (is_human) AS human_count,
    count(*) FILTER (author.typename = 'Bot') AS bot_count,
    count(*) FILTER (author.typename IS NULL) AS unknown_count,
    bot_count / count(*) AS bot_share,
    min(bot) AS top_bot
FROM facts
LEFT JOIN (
    SELECT repo, month_start, author.login AS bot
    FROM facts
    WHERE author.typename = 'Bot' AND bot IS NOT NULL
    GROUP BY repo, month_start, bot
    QUALIFY row_number() OVER (PARTITION BY repo, month_start ORDER BY count(*) DESC, bot) = 1
) USING (repo, month_start)
GROUP BY repo, month_start
