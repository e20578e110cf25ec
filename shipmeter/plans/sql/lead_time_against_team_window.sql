WITH quartiles AS (
    SELECT
        teamName,
        date,
        count(*) AS pr_count,
        quantile_cont(lead_hours, 0.25) AS hours_25pctile,
        median(lead_hours) AS hours_median,
        quantile_cont(lead_hours, 0.75) AS hours_75pctile
    FROM calendar
    JOIN owned ON merge_day BETWEEN date - 28 AND date
    WHERE is_human
    GROUP BY ALL
)
SELECT
    *,
    coalesce(process_time_hour - hours_75pctile > 1.5 * (hours_75pctile - hours_25pctile), false)
        AS is_slow
FROM (
    SELECT teamName, id, merge_day AS date, lead_hours AS process_time_hour
    FROM owned
    WHERE is_human
)
JOIN quartiles USING (teamName, date)
