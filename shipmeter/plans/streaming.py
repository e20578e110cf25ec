"""Plans that run the streaming jobs by replaying snapshot tables in incremental batches."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shipmeter.operators.calendars import order_by_date
from shipmeter.plans import defaults
from shipmeter.plans.snapshot import Sandbox
from shipmeter.sources.fact_table import Grain
from shipmeter.sources.key_index import FILE_ROWS
from shipmeter.streaming import incidents, metrics, pull_requests
from shipmeter.streaming.batches import BATCH_BYTES


def stream_pull_requests(
    spark: SparkSession,
    folder: str,
    grain: Grain = defaults.GRAIN,
    file_rows: int = FILE_ROWS,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Stream search pages into a new fact table and return its rows."""
    sandbox = Sandbox(spark, folder)
    fact_table = sandbox.fact_table(grain, copied=False)
    for pages_df in sandbox.deliveries("pr_search_pages", batch_bytes):
        pull_requests.stream_pull_requests(
            pages_df, fact_table, sandbox.stream_checkpoint, file_rows
        )
    return fact_table.read()


def stream_daily_merges(
    spark: SparkSession,
    folder: str,
    grain: Grain = defaults.GRAIN,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return daily merge counts per repository, ignoring duplicate deliveries."""
    sandbox = Sandbox(spark, folder)
    sink = sandbox.table("daily_merges")
    for merges_df in sandbox.deliveries("pull_requests", batch_bytes):
        metrics.stream_daily_merges(
            merges_df, sink.name, sandbox.stream_checkpoint, grain
        )
    return sink.read()


def stream_deploy_count_by_team(
    spark: SparkSession,
    folder: str,
    today: date = defaults.TODAY,
    grain: Grain = defaults.GRAIN,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the rolling release count for each team."""
    sandbox = Sandbox(spark, folder)
    sink = sandbox.table("team_deploys")
    for merges_df in sandbox.deliveries("pull_requests", batch_bytes):
        metrics.stream_deploy_count_by_team(
            merges_df, sandbox.relation, sink.name, sandbox.stream_checkpoint, grain
        )
    return metrics.drop_future_dates(sink.read(), today)


def stream_process_time_history(
    spark: SparkSession,
    folder: str,
    grain: Grain = defaults.GRAIN,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Return the organisation's rolling count and exact median lead time, newest date first."""
    sandbox = Sandbox(spark, folder)
    sink = sandbox.table("process_time_history")
    for merges_df in sandbox.deliveries("pull_requests", batch_bytes):
        metrics.stream_process_time_history(
            merges_df, sink.name, sandbox.stream_checkpoint, grain
        )
    return order_by_date(sink.read())


def stream_unreleased_changes(
    spark: SparkSession, folder: str, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Summarise the merged but unreleased changes for each repository."""
    sandbox = Sandbox(spark, folder)
    sink = sandbox.table("unreleased")
    for merges_df in sandbox.deliveries("pull_requests", batch_bytes):
        metrics.stream_unreleased_changes(
            merges_df, sink.name, sandbox.stream_checkpoint
        )
    return sink.read()


def stream_incident_suspects(
    spark: SparkSession,
    folder: str,
    grain: Grain = defaults.GRAIN,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Join each incident to its repository's latest release within the preceding day."""
    sandbox = Sandbox(spark, folder)
    sink = sandbox.table("incident_suspects")
    sources = (
        sandbox.deliveries(name, batch_bytes) for name in ("pull_requests", "incidents")
    )
    for streams in zip(*sources):
        incidents.stream_incident_suspects(
            *streams, sink.name, sandbox.stream_checkpoint, grain
        )
    return sink.read()
