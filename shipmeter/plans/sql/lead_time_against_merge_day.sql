SELECT
    id,
    repo AS repositoryNameWithOwner,
    merge_day AS date,
    lead_hours AS process_time_hour,
    count(*) OVER same_day AS pr_count,
    quantile_cont(lead_hours, 0.25) OVER same_day AS hours_25pctile,
    median(lead_hours) OVER same_day AS hours_median,
    quantile_cont(lead_hours, 0.75) OVER same_day AS hours_75pctile,
    coalesce(lead_hours - hours_75pctile > 1.5 * (hours_75pctile - hours_25pctile), false)
        AS is_slow
FROM facts
WHERE is_human
WINDOW same_day AS (PARTITION BY merge_day)
