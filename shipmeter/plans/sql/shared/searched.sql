-- The slices of merge time, in microseconds, that were searched, and whether the search failed.
SELECT DISTINCT
    epoch_us(merged_from) AS first_instant,
    epoch_us(merged_to) AS last_instant,
    search_id IN (
        SELECT search_id FROM search_pages GROUP BY search_id, after_cursor HAVING count(nodes) = 0
    ) AS failed
FROM pr_search_pages
