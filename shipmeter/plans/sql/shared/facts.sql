-- Every pull request with the values that the metrics derive from it.
SELECT
    *,
    repository.nameWithOwner AS repo,
    make_timestamp(epoch_us(mergedAt))::DATE AS merge_day,
    date_trunc('month', merge_day)::DATE AS month_start,
    (epoch_us(mergedAt) - epoch_us(firstCommittedAt)) // 1000000 AS lead_seconds,
    lead_seconds // 3600 AS lead_hours,
    coalesce(author.typename <> 'Bot', false) AS is_human,
    baseRefName IN ('main', 'master') AS on_trunk,
    starts_with(title, 'Release ') OR starts_with(title, '【リリース】') AS by_title,
    coalesce(list_has_any(labelNames, ['Release', 'release']), false) AS by_label,
    on_trunk AND (by_title OR by_label) AS is_release
FROM pull_requests
