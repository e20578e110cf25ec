WITH releases AS (
    SELECT teamName, merge_day FROM owned WHERE is_release
), dates AS (
    SELECT
        teamName,
        unnest(generate_series(min(merge_day), DATE '2024-12-31', INTERVAL 1 DAY))::DATE AS date
    FROM releases
    GROUP BY teamName
), counted AS (
    SELECT
        date,
        teamName,
        count(*) FILTER (merge_day = date) AS deploy_count,
        min(date - merge_day)::INTEGER AS days_since_deploy
    FROM dates
    JOIN releases USING (teamName)
    WHERE merge_day <= date
    GROUP BY ALL
), merge_days AS (
    SELECT DISTINCT merge_day FROM facts
)
SELECT
    *,
    date IN (SELECT * FROM merge_days) AS imported,
    (SELECT count(*) FROM merge_days WHERE merge_day BETWEEN date - days_since_deploy + 1 AND date)
        AS imported_days_since_deploy
FROM counted
