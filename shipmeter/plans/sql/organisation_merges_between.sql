SELECT
    id,
    repo AS repositoryNameWithOwner,
    mergedAt,
    merge_day AS merged_at_trunc,
    lead_seconds AS process_time,
    lead_hours AS process_time_hour
FROM facts
WHERE mergedAt BETWEEN '2024-03-09 12:00:00+00' AND '2024-10-01 00:00:00+00'
    AND starts_with(repo, 'vantorel/')
