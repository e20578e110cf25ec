WITH borders AS (
    SELECT unnest([first_instant, last_instant + 1, epoch_us(TIMESTAMP '2024-12-19')]) AS instant
    FROM searched
), gaps AS (
    SELECT instant
    FROM (SELECT DISTINCT * FROM borders)
    JOIN searched ON instant BETWEEN first_instant AND last_instant
    WHERE make_timestamp(instant) BETWEEN '2024-12-19' AND '2024-12-20'
    GROUP BY instant
    HAVING bool_and(failed)
), outcome AS (
    SELECT count(nodes) > 0 AND NOT EXISTS (SELECT * FROM gaps) AS loads FROM search_pages
)
SELECT * FROM pull_requests
WHERE mergedAt NOT BETWEEN '2024-12-19 00:00:00+00' AND '2024-12-20 00:00:00+00'
    OR NOT (SELECT loads FROM outcome)
UNION ALL
SELECT * EXCLUDE (page_id, position, run_id, fetched_at)
FROM fetched
WHERE mergedAt BETWEEN '2024-12-19 00:00:00+00' AND '2024-12-20 00:00:00+00'
    AND id IS NOT NULL AND starts_with(repository.nameWithOwner, 'vantorel/')
    AND (SELECT loads FROM outcome)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY (fetched_at, page_id, position) DESC) = 1
