SELECT
    date,
    id,
    repo AS repositoryNameWithOwner,
    merge_day AS merged_at_trunc,
    (date - merge_day)::INTEGER AS age_days
FROM calendar
JOIN facts ON merge_day BETWEEN date - 28 AND date
WHERE is_release AND date <= DATE '2024-12-15'
