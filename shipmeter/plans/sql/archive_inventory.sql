SELECT
    'delivery=' || run_id AS delivery,
    valid_pages,
    invalid_pages,
    count(position) - count(merge_day) AS unusable_nodes,
    min(merge_day) AS first_merge_day,
    max(merge_day) AS last_merge_day,
    count(DISTINCT merge_day) AS merge_day_count
FROM (
    SELECT run_id, count(nodes) AS valid_pages, count(*) - count(nodes) AS invalid_pages
    FROM search_pages
    GROUP BY run_id
)
LEFT JOIN (
    SELECT run_id, position, if(id IS NULL, NULL, timezone('UTC', mergedAt)::DATE) AS merge_day
    FROM fetched
) USING (run_id)
GROUP BY run_id, valid_pages, invalid_pages
