WITH reloaded AS (
    SELECT author, repository, mergedAt, firstCommittedAt
    FROM pull_requests
    WHERE mergedAt NOT BETWEEN '2024-12-19 00:00:00+00' AND '2024-12-31 00:00:00+00'
    UNION ALL
    SELECT author, repository, mergedAt, firstCommittedAt
    FROM fetched
    WHERE mergedAt BETWEEN '2024-12-19 00:00:00+00' AND '2024-12-31 00:00:00+00'
        AND id IS NOT NULL AND starts_with(repository.nameWithOwner, 'vantorel/')
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, page_id, position) DESC) = 1
), timed AS (
    SELECT
        teamName,
        make_timestamp(epoch_us(mergedAt))::DATE AS merge_day,
        (epoch_us(mergedAt) - epoch_us(firstCommittedAt)) // 3600000000 AS lead_hours
    FROM reloaded
    JOIN imported_entries ON repo = repository.nameWithOwner
    JOIN teams_to_show USING (teamName)
    WHERE author.typename <> 'Bot'
)
SELECT
    merge_day + age::INTEGER AS date,
    teamName,
    count(*) AS pr_count,
    median(lead_hours) AS time_to_merge_hours_median,
    quantile_cont(lead_hours, 0.25) AS time_to_merge_hours_25pctile,
    quantile_cont(lead_hours, 0.75) AS time_to_merge_hours_75pctile,
    count(*) FILTER (age <= 7) AS pr_count_7d,
    median(lead_hours) FILTER (age <= 7) AS time_to_merge_hours_7d_median,
    quantile_cont(lead_hours, 0.25) FILTER (age <= 7) AS time_to_merge_hours_7d_25pctile,
    quantile_cont(lead_hours, 0.75) FILTER (age <= 7) AS time_to_merge_hours_7d_75pctile
FROM (SELECT *, unnest(range(29)) AS age FROM timed)
WHERE date <= (SELECT max(merge_day) FROM timed)
GROUP BY ALL
HAVING min(age) <= 7
