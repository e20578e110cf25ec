SELECT
    opened + age::INTEGER AS date,
    teamName,
    count(*) AS open_count,
    avg(age) AS mean_age_days,
    max(age) AS max_age_days
FROM (
    SELECT teamName, opened, unnest(range(merge_day - opened)) AS age
    FROM (SELECT *, make_timestamp(epoch_us(createdAt))::DATE AS opened FROM owned WHERE is_human)
)
GROUP BY ALL
