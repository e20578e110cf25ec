SELECT id, to_json(exported)::VARCHAR AS line
FROM (
    SELECT * EXCLUDE (times) REPLACE (
        times[1] AS createdAt, times[2] AS mergedAt, times[3] AS firstCommittedAt
    )
    FROM (
        SELECT *, [
            replace(strftime(make_timestamp(epoch_us(t)), '%Y-%m-%dT%H:%M:%S.%fZ'), '.000000', '')
            FOR t IN [createdAt, mergedAt, firstCommittedAt]
        ] AS times
        FROM pull_requests
    )
) AS exported
