SELECT
    coalesce(size, 'all') AS size_class,
    coalesce(reviewed, 'all') AS review_class,
    count(*) AS pr_count,
    quantile_cont(lead_seconds, 0.25) / 3600 AS hours_25pctile,
    median(lead_seconds) / 3600 AS hours_median,
    quantile_cont(lead_seconds, 0.75) / 3600 AS hours_75pctile
FROM (
    SELECT
        lead_seconds,
        additions + deletions AS lines,
        CASE WHEN lines < 10 THEN 'xs' WHEN lines < 100 THEN 's' WHEN lines < 1000 THEN 'm' ELSE 'l'
        END AS size,
        CASE
            WHEN reviews.totalCount < 1 THEN 'none'
            WHEN reviews.totalCount = 1 THEN 'one'
            WHEN reviews.totalCount > 1 THEN 'several'
            ELSE 'unknown'
        END AS reviewed
    FROM facts
    WHERE is_human
)
GROUP BY CUBE (size, reviewed)
HAVING count(*) > 0
