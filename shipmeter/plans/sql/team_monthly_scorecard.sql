WITH monthly AS (
    SELECT
        teamName,
        month_start,
        count(*) FILTER (is_human) AS pr_count,
        median(lead_hours) FILTER (is_human) AS hours_median,
        count(*) FILTER (is_release) AS deploy_count
    FROM owned
    GROUP BY ALL
)
SELECT
    *,
    hours_median - (
        SELECT hours_median FROM monthly
        WHERE teamName = this.teamName AND month_start = this.month_start - INTERVAL 1 MONTH
    ) AS hours_change,
    CASE WHEN hours_median IS NOT NULL
        THEN rank() OVER (PARTITION BY month_start ORDER BY hours_median NULLS LAST)
    END AS speed_rank
FROM monthly AS this
