SELECT
    teamName,
    count(*) AS week_count,
    CASE WHEN count(*) > 1 THEN regr_slope(y, x) END AS slope_hours_per_week,
    CASE WHEN count(*) > 1 THEN regr_intercept(y, x) END AS intercept_hours
FROM (
    SELECT teamName, floor((merge_day - DATE '2024-01-01') / 7) AS x, median(lead_hours) AS y
    FROM owned
    WHERE is_human AND firstCommittedAt IS NOT NULL
    GROUP BY ALL
)
GROUP BY teamName
