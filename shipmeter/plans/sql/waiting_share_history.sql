WITH shares AS (
    SELECT
        merge_day,
        CASE WHEN firstCommittedAt < mergedAt THEN least(1, greatest(0,
            (epoch_us(mergedAt) - epoch_us(createdAt))
            / (epoch_us(mergedAt) - epoch_us(firstCommittedAt))
        )) END AS share
    FROM facts
    WHERE is_human
)
SELECT
    date,
    count(*) AS pr_count,
    quantile_cont(share, 0.25) AS share_25pctile,
    median(share) AS share_median,
    quantile_cont(share, 0.75) AS share_75pctile
FROM calendar
JOIN shares ON merge_day BETWEEN date - 28 AND date
WHERE date <= (SELECT max(merge_day) FROM shares)
GROUP BY date
