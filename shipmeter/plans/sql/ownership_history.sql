WITH good_listings AS (
    SELECT DISTINCT refreshed_at FROM listing_pages WHERE good
), sightings AS (
    SELECT *, list(refreshed_at) OVER (PARTITION BY teamName, repo) AS all_sightings
    FROM listed_pairs
), ended AS (
    SELECT *, (
        SELECT min(later.refreshed_at)
        FROM good_listings AS later
        WHERE later.refreshed_at > sightings.refreshed_at
            AND NOT list_contains(all_sightings, later.refreshed_at)
    ) AS valid_to
    FROM sightings
)
SELECT teamName, repo AS repositoryNameWithOwner, min(refreshed_at) AS valid_from, valid_to
FROM ended
GROUP BY ALL
