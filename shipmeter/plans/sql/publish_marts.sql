WITH series AS (
    SELECT 'process_time_history' AS output_name, date, count(*) AS total
    FROM calendar JOIN facts ON merge_day BETWEEN date - 28 AND date
    WHERE is_human AND date <= (SELECT max(merge_day) FROM facts WHERE is_human)
    GROUP BY date
    UNION ALL
    SELECT 'process_time_history_by_team_name', date, count(*)
    FROM calendar JOIN bridged ON merge_day BETWEEN date - 28 AND date
    WHERE is_human AND date <= (SELECT max(merge_day) FROM bridged WHERE is_human)
    GROUP BY date, teamName
    HAVING max(merge_day) >= date - 7
    UNION ALL
    SELECT 'deploy_count', date, count(*)
    FROM calendar JOIN facts ON merge_day BETWEEN date - 28 AND date
    WHERE is_release AND date <= DATE '2024-12-31'
    GROUP BY date
    UNION ALL
    SELECT 'deploy_count_by_team_name', date, count(*)
    FROM calendar JOIN bridged ON merge_day BETWEEN date - 28 AND date
    WHERE is_release AND date <= DATE '2024-12-31'
    GROUP BY date, teamName
)
SELECT
    output_name,
    count(date) AS row_count,
    min(date) AS first_date,
    max(date) AS last_date,
    sum(total)::BIGINT AS count_total
FROM unnest([
    'process_time_history', 'process_time_history_by_team_name',
    'deploy_count', 'deploy_count_by_team_name'
]) AS outputs (output_name)
LEFT JOIN series USING (output_name)
GROUP BY output_name
UNION ALL
SELECT 'process_time_by_team_name', count(*), NULL, NULL, NULL
FROM bridged WHERE is_human
UNION ALL
SELECT 'teams_repositories_relation', count(*), NULL, NULL, NULL
FROM entries JOIN teams_to_show USING (teamName)
