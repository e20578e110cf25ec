SELECT
    date,
    teamName,
    count(*) AS pr_count,
    median(lead_hours) AS time_to_merge_hours_median,
    quantile_cont(lead_hours, 0.25) AS time_to_merge_hours_25pctile,
    quantile_cont(lead_hours, 0.75) AS time_to_merge_hours_75pctile,
    count(*) FILTER (recent) AS pr_count_7d,
    median(lead_hours) FILTER (recent) AS time_to_merge_hours_7d_median,
    quantile_cont(lead_hours, 0.25) FILTER (recent) AS time_to_merge_hours_7d_25pctile,
    quantile_cont(lead_hours, 0.75) FILTER (recent) AS time_to_merge_hours_7d_75pctile
FROM (
    SELECT date, teamName, lead_hours, merge_day >= date - 7 AS recent
    FROM calendar
    JOIN bridged ON merge_day BETWEEN date - 28 AND date
    WHERE is_human AND date <= (SELECT max(merge_day) FROM bridged WHERE is_human)
)
GROUP BY ALL
HAVING bool_or(recent)
