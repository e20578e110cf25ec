SELECT
    date,
    teamName,
    count(*) AS deploy_count,
    median(lead_hours) AS process_time_hours_median,
    median(lead_hours) AS time_to_merge_hours_median
FROM calendar
JOIN bridged ON merge_day BETWEEN date - 28 AND date
WHERE is_release AND date <= DATE '2024-12-31'
GROUP BY ALL
