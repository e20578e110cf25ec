SELECT
    label,
    month_start,
    count(*) AS pr_count,
    count(*) / max(total) AS month_share,
    median(lead_seconds) / 3600 AS hours_median
FROM (SELECT *, unnest(list_distinct(labelNames)) AS label FROM facts WHERE is_human)
JOIN (SELECT month_start, count(*) AS total FROM facts WHERE is_human GROUP BY ALL)
    USING (month_start)
GROUP BY ALL
