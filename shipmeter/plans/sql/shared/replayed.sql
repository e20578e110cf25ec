-- The fact table after all logged runs, each row with the run that added it.
WITH applied AS (
    SELECT *, row_number() OVER (ORDER BY started_at, run_id) AS turn
    FROM run_ranges
    WHERE NOT staged
        AND range_start IS NOT NULL
        AND run_id IN (SELECT run_id FROM pr_search_pages)
        AND run_id NOT IN (SELECT run_id FROM failed_requests)
), ever_stored AS (
    SELECT *, NULL::BIGINT AS run_id, 0 AS turn
    FROM pull_requests
    UNION ALL
    SELECT fetched.* EXCLUDE (page_id, position, run_id, fetched_at), run_id, turn
    FROM fetched
    JOIN applied USING (run_id)
    WHERE mergedAt BETWEEN range_start AND range_end
        AND id IS NOT NULL AND starts_with(repository.nameWithOwner, 'vantorel/')
    QUALIFY row_number() OVER (
        PARTITION BY run_id, id ORDER BY (fetched_at, page_id, position) DESC
    ) = 1
)
SELECT * EXCLUDE (turn)
FROM ever_stored
WHERE NOT EXISTS (
    SELECT * FROM applied
    WHERE applied.turn > ever_stored.turn AND mergedAt BETWEEN range_start AND range_end
)
