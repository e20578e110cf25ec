WITH sides AS (
    SELECT true AS is_live, id, to_json(live) AS fields
    FROM pull_requests AS live
    WHERE mergedAt >= (SELECT min(mergedAt) FROM pull_requests_reindex)
        AND mergedAt <= (SELECT max(mergedAt) FROM pull_requests_reindex)
    UNION ALL
    SELECT false, id, to_json(staged) FROM pull_requests_reindex AS staged
), one_sided AS (
    SELECT DISTINCT id, place, name
    FROM (SELECT *, unnest(json_keys(fields)) AS name, unnest(range(15)) AS place FROM sides)
    GROUP BY id, place, name, (fields -> name)::VARCHAR
    HAVING count(DISTINCT is_live) = 1
)
SELECT
    id,
    CASE
        WHEN staged_rows = 0 THEN 'only_live'
        WHEN live_rows = 0 THEN 'only_staged'
        ELSE if(differing IS NULL, 'same', 'changed')
    END AS status,
    live_rows,
    staged_rows,
    if(status = 'changed', differing, []) AS changed_columns
FROM (
    SELECT id, count(*) FILTER (is_live) AS live_rows, count(*) FILTER (NOT is_live) AS staged_rows
    FROM sides
    GROUP BY id
)
LEFT JOIN (SELECT id, list(name ORDER BY place) AS differing FROM one_sided GROUP BY id) USING (id)
