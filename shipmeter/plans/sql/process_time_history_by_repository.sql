SELECT
    date,
    repo AS repositoryNameWithOwner,
    count(*) AS pr_count,
    median(lead_hours) AS hours_median,
    quantile_cont(lead_hours, 0.75) AS hours_75pctile,
    quantile_cont(lead_hours, 0.95) AS hours_95pctile
FROM calendar
JOIN facts ON merge_day BETWEEN date - 28 AND date
WHERE is_human AND date <= (SELECT max(merge_day) FROM facts WHERE is_human)
GROUP BY ALL
