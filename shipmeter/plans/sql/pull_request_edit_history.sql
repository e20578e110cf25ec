WITH kept AS (
    SELECT * EXCLUDE (page_id, position, run_id)
    FROM fetched
    WHERE id IS NOT NULL AND mergedAt IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id, fetched_at ORDER BY (page_id, position) DESC) = 1
), states AS (
    SELECT
        *,
        to_json(kept) AS state,
        lag(to_json(kept)) OVER (PARTITION BY id ORDER BY fetched_at) AS earlier
    FROM kept
), compared AS (
    SELECT *, [
        name FOR name IN json_keys(state)
        IF name <> 'fetched_at' AND json_extract(state, name) <> json_extract(earlier, name)
    ] AS changed_columns
    FROM states
)
SELECT
    id,
    (row_number() OVER in_order)::INTEGER AS version,
    fetched_at AS valid_from,
    lead(fetched_at) OVER in_order AS valid_to,
    changed_columns,
    coalesce(
        baseRefName IN ('main', 'master') AND (
            starts_with(title, 'Release ') OR starts_with(title, '【リリース】')
            OR list_has_any(labelNames, ['Release', 'release'])
        ),
        false
    ) AS is_release
FROM compared
WHERE earlier IS NULL OR changed_columns <> []
WINDOW in_order AS (PARTITION BY id ORDER BY fetched_at)
