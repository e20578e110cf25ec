WITH recovered AS (
    SELECT * EXCLUDE (run_id) FROM replayed
    UNION ALL
    SELECT * EXCLUDE (file_id, line_no)
    FROM loaded_rows ANTI JOIN replayed USING (id)
    WHERE id IS NOT NULL AND mergedAt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY (file_id, line_no) DESC) = 1
)
SELECT
    teamName,
    (epoch_us(mergedAt) - epoch_us(firstCommittedAt)) // 3600000000 AS process_time_hour,
    recovered.*
FROM recovered
JOIN imported_entries ON repo = repository.nameWithOwner
JOIN teams_to_show USING (teamName)
WHERE author.typename <> 'Bot'
