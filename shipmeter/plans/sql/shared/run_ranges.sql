-- Each importer run with its range; both ends are null if either date is unreadable.
SELECT
    run_id,
    started_at,
    coalesce(use_reindex_table = '1', false) AS staged,
    CASE WHEN last_micros IS NOT NULL THEN make_timestamptz(first_micros) END AS range_start,
    CASE WHEN first_micros IS NOT NULL THEN make_timestamptz(last_micros) END AS range_end
FROM (
    SELECT
        *,
        CASE coalesce(len(end_date), 0)
            WHEN 0 THEN epoch_us(started_at) // 86400000000 * 86400000000
            WHEN 10 THEN epoch_us(try_cast(end_date AS TIMESTAMP))
            ELSE epoch_us(try_cast(end_date AS TIMESTAMPTZ))
        END AS last_micros,
        CASE coalesce(len(start_date), 0)
            WHEN 0 THEN last_micros - 86400000000
            WHEN 10 THEN epoch_us(try_cast(start_date AS TIMESTAMP))
            ELSE epoch_us(try_cast(start_date AS TIMESTAMPTZ))
        END AS first_micros
    FROM import_runs
)
