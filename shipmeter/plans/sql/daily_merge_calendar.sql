WITH counted AS (
    SELECT date, count(id) AS row_count, count(DISTINCT id) AS id_count
    FROM calendar
    LEFT JOIN facts ON merge_day = date
    WHERE date <= (SELECT max(merge_day) FROM facts)
    GROUP BY date
), bounded AS (
    SELECT
        *,
        max(date) FILTER (row_count > 0) OVER (ORDER BY date) AS busy_before,
        min(date) FILTER (row_count > 0) OVER (ORDER BY date DESC) AS busy_after
    FROM counted
)
SELECT
    date,
    row_count,
    id_count,
    CASE WHEN row_count = 0 THEN busy_before + 1 END AS gap_start,
    if(row_count = 0, busy_after - busy_before - 1, 0) AS gap_days
FROM bounded
