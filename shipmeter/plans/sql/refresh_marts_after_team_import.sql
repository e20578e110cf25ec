WITH bridges AS (
    SELECT *
    FROM (SELECT false AS is_new, * FROM entries UNION ALL SELECT true, * FROM imported_entries)
    JOIN teams_to_show USING (teamName)
), joined AS (
    SELECT is_new, teamName, facts.*, facts AS whole FROM facts JOIN bridges USING (repo)
), spread AS (
    SELECT *, merge_day + age::INTEGER AS date
    FROM (
        SELECT *, unnest(range(29)) AS age
        FROM (
            SELECT
                is_new, teamName, merge_day, lead_hours, is_human, is_release,
                max(merge_day) FILTER (is_human) OVER (PARTITION BY is_new) AS last_day
            FROM joined
        )
    )
), outputs (output_name, is_new, teamName, content) AS (
    SELECT 'teams_repositories_relation', is_new, teamName, to_json([repo]) FROM bridges
    UNION ALL
    SELECT 'process_time_by_team_name', is_new, teamName, to_json(whole) FROM joined WHERE is_human
    UNION ALL
    SELECT 'process_time_history_by_team_name', is_new, teamName, json_array(
        date,
        count(*),
        quantile_cont(lead_hours, [0.25, 0.5, 0.75]),
        count(*) FILTER (age <= 7),
        quantile_cont(lead_hours, [0.25, 0.5, 0.75]) FILTER (age <= 7)
    )
    FROM spread
    WHERE is_human AND date <= last_day
    GROUP BY is_new, teamName, date
    HAVING min(age) <= 7
    UNION ALL
    SELECT 'deploy_count_by_team_name', is_new, teamName, json_array(
        date, count(*), median(lead_hours)
    )
    FROM spread
    WHERE is_release AND date <= DATE '2024-12-31'
    GROUP BY is_new, teamName, date
), copies AS (
    SELECT
        output_name,
        teamName,
        count(*) FILTER (NOT is_new) AS old_copies,
        count(*) FILTER (is_new) AS new_copies
    FROM outputs
    GROUP BY output_name, teamName, content
)
SELECT
    output_name,
    teamName,
    sum(old_copies)::BIGINT AS rows_before,
    sum(new_copies)::BIGINT AS rows_after,
    sum(greatest(old_copies - new_copies, 0))::BIGINT AS rows_removed,
    sum(greatest(new_copies - old_copies, 0))::BIGINT AS rows_added
FROM copies
GROUP BY ALL
