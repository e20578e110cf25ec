WITH releases AS (
    SELECT DISTINCT id, repo, mergedAt, month_start FROM facts WHERE is_release
), tickets AS (
    SELECT id, repo, mergedAt, opened_at, resolved_at
    FROM incidents
    JOIN releases ON repo = repository
        AND epoch_us(opened_at) - epoch_us(mergedAt) BETWEEN 0 AND 86400000000
    QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY mergedAt DESC, id) = 1
), outcomes AS (
    SELECT
        repo,
        month_start,
        count(opened_at) > 0 AS suspected,
        CASE WHEN bool_and(coalesce(resolved_at >= opened_at, false))
            THEN (epoch_us(max(resolved_at)) - epoch_us(min(opened_at))) // 1000000
        END AS seconds
    FROM releases
    LEFT JOIN tickets USING (id, repo, mergedAt)
    GROUP BY id, repo, mergedAt, month_start
)
SELECT
    teamName,
    month_start,
    count(*) AS deploy_count,
    median(seconds) / 3600 AS hours_to_restore_median,
    count(*) FILTER (suspected) AS suspected_count,
    suspected_count / deploy_count AS incident_rate
FROM outcomes
JOIN (SELECT DISTINCT * FROM entries JOIN teams_to_show USING (teamName)) USING (repo)
GROUP BY teamName, month_start
