-- Each search with the outcome of following its cursors one page at a time.
WITH RECURSIVE used AS (
    SELECT
        search_id,
        page_id,
        after_cursor,
        len(nodes) AS size,
        coalesce((document ->> '$.search.pageInfo.hasNextPage')::BOOLEAN, false) AS has_next,
        document ->> '$.search.pageInfo.endCursor' AS end_cursor
    FROM search_pages
    WHERE nodes IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY search_id, after_cursor ORDER BY page_id DESC) = 1
), linked AS (
    SELECT used.*, following.page_id AS next_page
    FROM used
    LEFT JOIN used AS following
        ON used.has_next
        AND following.search_id = used.search_id
        AND following.after_cursor IS NOT DISTINCT FROM used.end_cursor
), visited AS (
    SELECT * FROM linked WHERE after_cursor IS NULL
    UNION
    SELECT linked.* FROM visited JOIN linked ON linked.page_id = visited.next_page
)
SELECT
    search_id,
    CASE
        WHEN bool_or(NOT has_next) THEN 'complete'
        WHEN bool_and(next_page IS NOT NULL) THEN 'loop'
        ELSE 'broken'
    END AS status,
    count(page_id) AS pages_reached,
    coalesce(sum(size), 0)::BIGINT AS node_count,
    coalesce(max(pages), 0) - count(page_id) AS pages_stranded
FROM (SELECT DISTINCT search_id FROM pr_search_pages)
LEFT JOIN (SELECT search_id, count(*) AS pages FROM used GROUP BY ALL) USING (search_id)
LEFT JOIN visited USING (search_id)
GROUP BY search_id
