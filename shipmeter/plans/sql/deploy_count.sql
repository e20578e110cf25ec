SELECT date, count(*) AS deploy_count, median(lead_seconds) / 3600 AS time_to_deploy_hour_median
FROM calendar
JOIN facts ON merge_day BETWEEN date - 28 AND date
WHERE is_release AND date <= DATE '2024-12-31'
GROUP BY date
