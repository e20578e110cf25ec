WITH RECURSIVE links AS (
    SELECT DISTINCT one.teamName AS member, other.teamName AS neighbour
    FROM entries AS one
    JOIN entries AS other USING (repo)
), connected AS (
    SELECT name AS teamName, name AS member FROM teams
    UNION
    SELECT teamName, neighbour FROM connected JOIN links USING (member)
)
SELECT
    connected.teamName,
    min(member) AS cluster_name,
    count(DISTINCT member) AS team_count,
    count(DISTINCT repo) AS repository_count
FROM connected
LEFT JOIN entries ON entries.teamName = member
GROUP BY ALL
