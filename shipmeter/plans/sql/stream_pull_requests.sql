SELECT * EXCLUDE (page_id, position, run_id, fetched_at)
FROM fetched
WHERE id IS NOT NULL AND mergedAt IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, page_id, position) DESC) = 1
