SELECT date, count(*) AS pr_count, median(lead_seconds) / 3600 AS process_time_hour_median
FROM calendar
JOIN facts ON merge_day BETWEEN date - 28 AND date
WHERE is_human AND date <= (SELECT max(merge_day) FROM facts WHERE is_human)
GROUP BY date
