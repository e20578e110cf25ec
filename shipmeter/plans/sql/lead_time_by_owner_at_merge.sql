WITH dated AS (
    SELECT *
    FROM facts
    ASOF JOIN (SELECT DISTINCT refreshed_at FROM listing_pages WHERE good)
        ON mergedAt >= refreshed_at
    WHERE is_human
)
SELECT teamName, month_start, count(*) AS pr_count, median(lead_hours) AS hours_median
FROM dated
JOIN listed_pairs USING (refreshed_at, repo)
WHERE teamName IN (SELECT * FROM teams_to_show)
GROUP BY ALL
