SELECT
    teamName,
    month_start,
    row_number() OVER (
        PARTITION BY teamName, month_start ORDER BY max(lead_hours) DESC, id
    )::INTEGER AS place,
    id,
    max(lead_hours) AS process_time_hour
FROM owned
WHERE is_human AND lead_hours IS NOT NULL
GROUP BY teamName, month_start, id
QUALIFY place <= 10
