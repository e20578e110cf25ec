WITH timed AS (
    SELECT
        make_timestamp(epoch_us(mergedAt))::DATE AS merge_day,
        (epoch_us(mergedAt) - epoch_us(firstCommittedAt)) // 1000000 AS lead_seconds
    FROM (
        SELECT * FROM pull_requests
        WHERE mergedAt NOT BETWEEN '2024-07-01 00:00:00+00' AND '2024-10-01 00:00:00+00'
        UNION ALL
        SELECT * FROM pull_requests_reindex
        WHERE mergedAt BETWEEN '2024-07-01 00:00:00+00' AND '2024-10-01 00:00:00+00'
    )
    WHERE author.typename <> 'Bot'
)
SELECT
    merge_day + age::INTEGER AS date,
    count(*) AS pr_count,
    median(lead_seconds) / 3600 AS process_time_hour_median
FROM (SELECT *, unnest(range(29)) AS age FROM timed)
WHERE date <= (SELECT max(merge_day) FROM timed)
GROUP BY ALL
