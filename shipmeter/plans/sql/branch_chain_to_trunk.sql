WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS n, repo, id, mergedAt, baseRefName, headRefName, on_trunk
    FROM facts
), successors AS (
    SELECT this.n, arg_min(other.n, (other.mergedAt, other.id, other.baseRefName)) AS successor
    FROM numbered AS this
    JOIN numbered AS other
        ON other.repo = this.repo
        AND other.headRefName = this.baseRefName
        AND other.mergedAt > this.mergedAt
    WHERE NOT this.on_trunk
    GROUP BY ALL
), walk AS (
    SELECT n AS origin, n, 0::BIGINT AS hops FROM numbered
    UNION ALL
    SELECT origin, successor, hops + 1 FROM walk JOIN successors USING (n)
)
SELECT
    this.id,
    this.mergedAt,
    hops,
    CASE WHEN final.on_trunk THEN final.id END AS trunk_id,
    CASE WHEN final.on_trunk THEN final.mergedAt END AS reached_trunk_at
FROM walk
JOIN numbered AS this ON this.n = origin
JOIN numbered AS final ON final.n = walk.n
WHERE walk.n NOT IN (SELECT n FROM successors)
