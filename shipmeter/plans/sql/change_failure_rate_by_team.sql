WITH releases AS (
    SELECT *, lead(released_at) OVER (PARTITION BY repo ORDER BY released_at) AS next_release
    FROM (SELECT DISTINCT repo, month_start, mergedAt AS released_at FROM facts WHERE is_release)
), fixes AS (
    SELECT repo, mergedAt AS fixed_at
    FROM facts
    WHERE on_trunk AND (starts_with(title, 'Revert ') OR list_contains(labelNames, 'hotfix'))
), outcomes AS (
    SELECT
        releases.repo,
        month_start,
        (epoch_us(fixed_at) - epoch_us(released_at)) // 1000000 AS wait,
        wait <= 48 * 3600 AND fixed_at <= coalesce(next_release, 'infinity') AS failed
    FROM releases
    ASOF LEFT JOIN fixes ON fixes.repo = releases.repo AND released_at < fixed_at
)
SELECT
    teamName,
    month_start,
    count(*) AS deploy_count,
    median(wait) FILTER (failed) / 3600 AS hours_to_fix_median,
    count(*) FILTER (failed) AS failed_count,
    failed_count / deploy_count AS failure_rate
FROM outcomes
JOIN (SELECT DISTINCT * FROM entries JOIN teams_to_show USING (teamName)) USING (repo)
GROUP BY teamName, month_start
