SELECT
    run_id,
    range_start,
    range_end,
    if(staged, 'pull_requests_reindex', 'pull_requests') AS target,
    (SELECT count(*) FROM search_pages WHERE run_id = run.run_id) AS page_count,
    (SELECT count(*) - count(nodes) FROM search_pages WHERE run_id = run.run_id) AS invalid_pages,
    (SELECT count(*) FROM failed_requests WHERE run_id = run.run_id) AS failed_requests,
    (SELECT count(*) FROM fetched WHERE run_id = run.run_id) AS node_count,
    (SELECT count(DISTINCT id) FROM fetched WHERE run_id = run.run_id) AS id_count
FROM run_ranges AS run
