SELECT
    id, title, on_trunk, by_title, by_label, is_release,
    NOT is_release
        AND regexp_full_match(baseRefName, '[Mm][Aa]([Ii][Nn]|[Ss][Tt][Ee][Rr])')
        AND (
            regexp_matches(title, '^ *(' || word || ' |【リリース】)')
            OR coalesce(list_bool_or([regexp_full_match(x, word) FOR x IN labelNames]), false)
        ) AS near_miss
FROM (SELECT *, '[Rr][Ee][Ll][Ee][Aa][Ss][Ee]' AS word FROM facts)
