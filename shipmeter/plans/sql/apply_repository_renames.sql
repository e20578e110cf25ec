WITH sightings AS (
    SELECT DISTINCT
        id, live.repository.nameWithOwner AS old_name, staged.repository.nameWithOwner AS new_name
    FROM pull_requests live JOIN pull_requests_reindex staged USING (id)
), majorities AS (
    SELECT old_name, new_name
    FROM sightings
    JOIN (SELECT old_name, count(DISTINCT id) AS witnesses FROM sightings GROUP BY ALL)
        USING (old_name)
    WHERE new_name IS NOT NULL
    GROUP BY old_name, new_name, witnesses
    HAVING 2 * count(*) > witnesses
    QUALIFY count(*) OVER (PARTITION BY old_name) = 1
)
SELECT pull_requests.* REPLACE (
    {'nameWithOwner': coalesce(new_name, repository.nameWithOwner)} AS repository
)
FROM pull_requests
LEFT JOIN majorities ON old_name = repository.nameWithOwner
