SELECT * EXCLUDE (run_id, fetched_at) FROM fetched
