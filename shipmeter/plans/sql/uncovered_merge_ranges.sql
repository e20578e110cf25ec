WITH slices AS MATERIALIZED (
    SELECT epoch_us(min(merged_from)) AS since, epoch_us(max(merged_to)) AS until, status
    FROM pr_search_pages
    JOIN audited_searches USING (search_id)
    GROUP BY search_id, status
), borders AS (
    SELECT unnest([since, until]) AS border FROM slices
    UNION
    SELECT unnest(range(since // 86400000000 * 86400000000, until, 86400000000)) FROM slices
), stretches AS (
    SELECT
        border,
        lead(border) OVER (ORDER BY border) AS next_border,
        coalesce(bool_and(status <> 'complete'), false) AS missing
    FROM borders
    LEFT JOIN slices ON since <= border AND border < until
    GROUP BY border
)
SELECT
    make_timestamp(border)::DATE AS date,
    make_timestamptz(min(border)) AS merged_from,
    make_timestamptz(max(next_border)) AS merged_to
FROM (SELECT *, count(*) FILTER (NOT missing) OVER (ORDER BY border) AS gap FROM stretches)
WHERE missing
GROUP BY date, gap
