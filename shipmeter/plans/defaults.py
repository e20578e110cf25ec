"""Default arguments for plans called from Python.

The organisation and dates match the sample snapshots so that runs on them are reproducible. The
CLI never uses the default organisation or dates: it takes them from its options and the clock.
"""

from datetime import date, timedelta

from shipmeter.periods import Period

# Plans copy whole tables into a sandbox, so the library's finer partitioning has no benefit here.
GRAIN = "month"
TEAM_BUCKETS = 1

ORGANISATION = "vantorel"
TODAY = date(2024, 12, 31)

# Run date of the daily import, start date of the nightly job's catch-up range, and as-of date of
# the deploy chart drill-down.
DAILY_IMPORT_DAY = date(2024, 12, 20)
CATCH_UP_START = date(2024, 12, 19)
DRILL_DOWN_DAY = date(2024, 12, 15)

# Nightly mart refresh schedule: number of runs, last run date, and start offset from midnight.
NIGHTS = 5
LAST_NIGHT = date(2024, 12, 24)
NIGHTLY_START_OFFSET = timedelta(hours=2)

# Merge-time ranges for the jobs that operate on a period.
BACKFILL_PERIOD = Period.of("2024-10-01", "2025-01-01")
REINDEX_PERIOD = Period.of("2023-01-01", "2025-01-01")
RELOAD_PERIOD = Period.of("2024-07-01", "2024-10-01")
REPLACE_PERIOD = Period.of("2024-07-15T12:00", "2024-10-08")
DELETE_PERIOD = Period.of("2024-03-09T12:00", "2024-04-02")
WITHDRAWAL_PERIOD = Period.of("2023-06-01T12:00", "2023-07-10")
LISTING_PERIOD = Period.of("2024-03-09T12:00", "2024-10-01")

# Week 0 of the trend lines, and the exclusive end dates of the models' training data.
TREND_ORIGIN = date(2024, 1, 1)
TRAINING_CUTOFF = date(2024, 10, 1)
FIRST_FORECAST_WEEK = date(2024, 11, 18)
