SELECT
    teamName,
    month_start,
    count(*) AS pr_count,
    quantile_cont(share, 0.25) AS share_25pctile,
    median(share) AS share_median,
    quantile_cont(share, 0.75) AS share_75pctile
FROM (
    SELECT
        teamName,
        month_start,
        CASE WHEN firstCommittedAt < mergedAt THEN least(1, greatest(0,
            (epoch_us(mergedAt) - epoch_us(createdAt))
            / (epoch_us(mergedAt) - epoch_us(firstCommittedAt))
        )) END AS share
    FROM owned
    WHERE is_human
)
GROUP BY teamName, month_start
