-- Each saved team page, with its nodes if it is valid and whether its whole listing is good.
SELECT *, bool_and(nodes IS NOT NULL) OVER (PARTITION BY refreshed_at) AS good
FROM (
    SELECT
        page_id,
        refreshed_at,
        CASE WHEN json_valid(body) THEN body END::JSON AS document,
        CASE WHEN json_type(document, '$.organization.teams.nodes') = 'ARRAY'
            THEN json_extract(document, '$.organization.teams.nodes[*]')
        END AS nodes
    FROM team_pages
)
