"""Streaming jobs that incrementally update tables as pages and merges arrive.

Backfills deliver old merges late by design, so no job uses a watermark or drops late data.
Unbounded state is therefore stored in partitioned tables, and each batch rewrites only the affected
partitions. Every update is idempotent, so a job can fail at any point and resume from its
checkpoint with the same result. Keep or reset a job's tables and checkpoint folder together.
"""
