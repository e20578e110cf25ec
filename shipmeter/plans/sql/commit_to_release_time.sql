SELECT
    id,
    mergedAt,
    release_id,
    released_at,
    (epoch_us(released_at) - epoch_us(mergedAt)) // 3600000000 AS wait_hours,
    (epoch_us(released_at) - epoch_us(firstCommittedAt)) // 3600000000 AS commit_to_release_hours
FROM facts
ASOF LEFT JOIN (
    SELECT repo, mergedAt AS released_at, min(id) AS release_id
    FROM facts
    WHERE is_release
    GROUP BY ALL
) AS releases ON releases.repo = facts.repo AND mergedAt <= released_at
WHERE is_human AND NOT is_release
