SELECT incident_id, incidents.repository, opened_at, id AS release_id, mergedAt AS released_at
FROM incidents
LEFT JOIN (SELECT id, repo, mergedAt FROM facts WHERE is_release)
    ON repo = incidents.repository
    AND epoch_us(opened_at) - epoch_us(mergedAt) BETWEEN 0 AND 86400000000
QUALIFY row_number() OVER (PARTITION BY incident_id ORDER BY mergedAt DESC, id) = 1
