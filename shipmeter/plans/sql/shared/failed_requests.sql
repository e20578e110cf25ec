-- The requests for which no valid page was saved.
SELECT run_id, search_id, after_cursor
FROM search_pages
GROUP BY ALL
HAVING count(nodes) = 0
