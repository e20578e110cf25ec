SELECT
    date_trunc('quarter', merge_day)::DATE AS quarter_start,
    scope,
    CASE scope WHEN 'all' THEN 'all' WHEN 'owner' THEN split_part(repo, '/', 1) ELSE repo END
        AS scope_name,
    count(*) AS pr_count,
    median(lead_seconds) / 3600 AS hours_median,
    quantile_cont(lead_seconds, 0.9) / 3600 AS hours_90pctile
FROM (SELECT *, unnest(['all', 'owner', 'repository']) AS scope FROM facts WHERE is_human)
GROUP BY ALL
