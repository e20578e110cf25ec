SELECT id, title, mergedAt, run_id FROM replayed
