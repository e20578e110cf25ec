WITH runs (run, starts_at) AS (
    VALUES (1, TIMESTAMPTZ '2024-12-20 00:00:00+00'), (2, TIMESTAMPTZ 'infinity')
), seen AS MATERIALIZED (
    SELECT
        run, search_id, after_cursor, merged_from, merged_to,
        nodes IS NOT NULL AS is_valid,
        coalesce((document ->> '$.search.pageInfo.hasNextPage') = 'true', false) AS has_next,
        document ->> '$.search.pageInfo.endCursor' AS end_cursor
    FROM runs JOIN search_pages ON fetched_at < starts_at
), unanswered AS (
    SELECT run, search_id,
        unnest([NULL, after_cursor, CASE WHEN is_valid AND has_next THEN end_cursor END])
    FROM seen
    EXCEPT
    SELECT run, search_id, after_cursor FROM seen WHERE is_valid
), complete AS (
    SELECT run, search_id FROM seen WHERE is_valid AND NOT has_next
    EXCEPT
    SELECT run, search_id FROM unanswered
), days AS (
    SELECT runs.*, DATE '2024-10-01' + number::INTEGER AS date,
        epoch_us(date::TIMESTAMP) AS midnight
    FROM runs, range(93) AS numbers (number)
), slices AS (
    SELECT DISTINCT
        run,
        date,
        greatest(epoch_us(merged_from), midnight) AS opens,
        least(epoch_us(merged_to) + 1, midnight + 86400000000) AS closes
    FROM seen JOIN complete USING (run, search_id) JOIN days USING (run)
    WHERE opens < closes
), gains AS (
    SELECT run, date, greatest(0, closes - greatest(opens, max(closes) OVER earlier)) AS micros
    FROM slices
    WINDOW earlier AS (
        PARTITION BY run, date ORDER BY opens, closes
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )
), dated AS MATERIALIZED (
    SELECT run, make_timestamp(epoch_us(mergedAt))::DATE AS date, fetched.*
    FROM runs JOIN fetched ON fetched_at < starts_at
    WHERE id IS NOT NULL
), states AS (
    SELECT run, date, coalesce(micros, 0) / 86400000000 AS covered_share, coalesce(n, 0) AS n_nodes
    FROM days
    LEFT JOIN (SELECT run, date, sum(micros) AS micros FROM gains GROUP BY ALL) USING (run, date)
    LEFT JOIN (SELECT run, date, count(*) AS n FROM dated GROUP BY ALL) USING (run, date)
), outcomes AS (
    SELECT
        *,
        CASE
            WHEN covered_share < 1 THEN 'incomplete'
            WHEN lag(covered_share) OVER so_far = 1 AND lag(n_nodes) OVER so_far = n_nodes
                THEN 'current'
            ELSE 'reloaded'
        END AS outcome,
        max(CASE WHEN covered_share = 1 THEN run ELSE 0 END) OVER so_far AS loaded_in
    FROM states
    WINDOW so_far AS (PARTITION BY date ORDER BY run)
), versions AS (
    SELECT 0 AS loaded_in, make_timestamp(epoch_us(mergedAt))::DATE AS date, id, reviews
    FROM pull_requests
    UNION ALL
    SELECT run, date, id, reviews
    FROM dated
    WHERE starts_with(repository.nameWithOwner, 'vantorel/')
    QUALIFY row_number()
        OVER (PARTITION BY run, date, id ORDER BY (fetched_at, page_id, position) DESC) = 1
)
SELECT
    run,
    date,
    outcome,
    covered_share,
    count(id) AS row_count,
    coalesce(sum(reviews.totalCount), 0)::BIGINT AS review_count
FROM outcomes LEFT JOIN versions USING (loaded_in, date)
GROUP BY run, date, outcome, covered_share
