-- Every date on which a trailing window can hold a merge.
SELECT unnest(generate_series(min(merge_day), max(merge_day) + 28, INTERVAL 1 DAY))::DATE AS date
FROM facts
