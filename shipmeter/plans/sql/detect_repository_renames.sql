SELECT
    *,
    (SELECT count(*) FROM facts WHERE repo = old_name) AS live_rows,
    EXISTS (SELECT * FROM entries WHERE repo = new_name)
        AND NOT EXISTS (SELECT * FROM entries WHERE repo = old_name) AS orphaned
FROM (
    SELECT
        repo AS old_name,
        staged.repository.nameWithOwner AS new_name,
        count(DISTINCT id) AS shared_ids
    FROM facts
    JOIN pull_requests_reindex AS staged USING (id)
    WHERE old_name <> new_name
    GROUP BY ALL
)
