WITH merges AS (
    SELECT
        author.login,
        month_start,
        lead_hours,
        min(month_start) OVER (PARTITION BY author.login) AS cohort_start
    FROM facts
    WHERE is_human AND author.login IS NOT NULL
), cohorts AS (
    SELECT cohort_start, count(DISTINCT login) AS cohort_size FROM merges GROUP BY ALL
)
SELECT
    cohort_start,
    month_start,
    cohort_size,
    (SELECT count(DISTINCT merge_day) >= 60 FROM facts WHERE merge_day < cohort_start) AS newcomers,
    count(DISTINCT login) AS active_developers,
    count(login) AS pr_count,
    median(lead_hours) AS hours_median
FROM cohorts
JOIN (SELECT DISTINCT month_start FROM facts) ON month_start >= cohort_start
LEFT JOIN merges USING (cohort_start, month_start)
GROUP BY cohort_start, month_start, cohort_size
