WITH tickets AS (
    SELECT DISTINCT
        teamName,
        make_timestamp(epoch_us(opened_at)) AS began,
        least(make_timestamp(epoch_us(resolved_at)), TIMESTAMP '2025-01-01') AS ended
    FROM incidents
    JOIN entries ON repo = repository
    JOIN teams_to_show USING (teamName)
    WHERE ended > began
), openings AS (
    SELECT DISTINCT teamName, began FROM tickets own
    WHERE NOT EXISTS (
        SELECT * FROM tickets other
        WHERE other.teamName = own.teamName AND other.began < own.began AND other.ended >= own.began
    )
), closings AS (
    SELECT DISTINCT teamName, ended FROM tickets own
    WHERE NOT EXISTS (
        SELECT * FROM tickets other
        WHERE other.teamName = own.teamName AND other.began <= own.ended AND other.ended > own.ended
    )
), outages AS (
    SELECT *, unnest(range(date_trunc('month', began)::TIMESTAMP, ended, INTERVAL 1 MONTH)) AS opens
    FROM (
        SELECT teamName, began, min(ended) AS ended
        FROM openings JOIN closings USING (teamName)
        WHERE closings.ended > began
        GROUP BY ALL
    )
)
SELECT
    teamName,
    opens::DATE AS month_start,
    count(*) AS outage_count,
    sum(epoch_us(least(ended, opens + INTERVAL 1 MONTH)) - epoch_us(greatest(began, opens))) / 3.6e9
        AS downtime_hours,
    max(epoch_us(ended) - epoch_us(began)) / 3.6e9 AS longest_outage_hours
FROM outages
GROUP BY ALL
