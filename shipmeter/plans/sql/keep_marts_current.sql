WITH nights AS (
    SELECT
        DATE '2024-12-20' + number::INTEGER AS night,
        night::TIMESTAMPTZ AS range_end,
        range_end - INTERVAL 1 DAY AS range_start,
        range_end + INTERVAL 2 HOUR AS starts_at
    FROM range(5) AS numbers (number)
), seen AS (
    SELECT nights.*, search_id, after_cursor, merged_from, merged_to, nodes IS NOT NULL AS is_valid
    FROM nights JOIN search_pages ON fetched_at < starts_at
), failures AS (
    SELECT DISTINCT night, search_id, true AS failed
    FROM seen GROUP BY night, search_id, after_cursor HAVING NOT bool_or(is_valid)
), slices AS (
    SELECT DISTINCT
        night,
        epoch_us(greatest(merged_from, range_start)) AS first_instant,
        epoch_us(least(merged_to, range_end)) AS last_instant,
        coalesce(failed, false) AS failed
    FROM seen LEFT JOIN failures USING (night, search_id)
    WHERE first_instant <= last_instant
), gaps AS (
    SELECT night
    FROM (SELECT DISTINCT night, unnest([first_instant, last_instant + 1]) AS instant FROM slices)
    JOIN slices USING (night)
    WHERE instant BETWEEN first_instant AND last_instant
    GROUP BY night, instant
    HAVING bool_and(failed)
), outcomes AS (
    SELECT *, night IN (SELECT night FROM seen WHERE is_valid EXCEPT SELECT night FROM gaps)
        AS import_ok
    FROM nights
), versions AS (
    SELECT NULL::DATE AS loaded_on, * FROM pull_requests
    UNION ALL
    SELECT night, fetched.* EXCLUDE (page_id, position, run_id, fetched_at)
    FROM outcomes JOIN fetched ON fetched_at < starts_at
    WHERE mergedAt BETWEEN range_start AND range_end
        AND id IS NOT NULL AND starts_with(repository.nameWithOwner, 'vantorel/')
    QUALIFY row_number()
        OVER (PARTITION BY night, id ORDER BY (fetched_at, page_id, position) DESC) = 1
), stored AS MATERIALIZED (
    SELECT
        night,
        repository.nameWithOwner AS repo,
        make_timestamp(epoch_us(mergedAt))::DATE AS merge_day,
        (epoch_us(mergedAt) - epoch_us(firstCommittedAt)) // 1000000 AS lead_seconds,
        author.typename <> 'Bot' AS is_human,
        baseRefName IN ('main', 'master') AND (
            starts_with(title, 'Release ') OR starts_with(title, '【リリース】')
            OR list_has_any(labelNames, ['Release', 'release'])
        ) AS is_release
    FROM nights, versions
    WHERE loaded_on IS NOT DISTINCT FROM (
        SELECT max(done.night) FROM outcomes AS done
        WHERE import_ok AND done.night <= nights.night
            AND mergedAt BETWEEN done.range_start AND done.range_end
    )
), shared_out AS (
    SELECT teamName, stored.*, lead_seconds // 3600 AS lead_hours
    FROM stored JOIN entries USING (repo) JOIN teams_to_show USING (teamName)
), members AS (
    SELECT night, 'process_time_history' AS output_name, NULL AS teamName, merge_day,
        lead_seconds / 3600 AS hours, max(merge_day) OVER (PARTITION BY night) AS last_day,
        28 AS shortest
    FROM stored WHERE is_human
    UNION ALL
    SELECT night, 'process_time_history_by_team_name', teamName, merge_day,
        lead_hours, max(merge_day) OVER (PARTITION BY night), 7
    FROM shared_out WHERE is_human
    UNION ALL
    SELECT night, 'deploy_count', NULL, merge_day, lead_seconds / 3600, night, 28
    FROM stored WHERE is_release
    UNION ALL
    SELECT night, 'deploy_count_by_team_name', teamName, merge_day, lead_hours, night, 28
    FROM shared_out WHERE is_release
), mart_rows AS (
    SELECT night, output_name, merge_day + age::INTEGER AS date, count(*) AS total,
        median(hours) AS hours
    FROM (SELECT *, unnest(range(29)) AS age FROM members)
    WHERE date <= last_day
    GROUP BY night, output_name, teamName, date, shortest
    HAVING min(age) <= shortest
    UNION ALL
    SELECT night, 'process_time_by_team_name', NULL, NULL, lead_hours
    FROM shared_out WHERE is_human
)
SELECT
    night,
    output_name,
    import_ok,
    count(mart_rows.night) AS row_count,
    min(date) AS first_date,
    max(date) AS last_date,
    sum(total)::BIGINT AS count_total,
    sum(hours) AS hours_total
FROM (
    SELECT night, import_ok, unnest([
        'process_time_history', 'process_time_by_team_name', 'process_time_history_by_team_name',
        'deploy_count', 'deploy_count_by_team_name'
    ]) AS output_name
    FROM outcomes
)
LEFT JOIN mart_rows USING (night, output_name)
GROUP BY night, output_name, import_ok
