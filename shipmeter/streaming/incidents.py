"""Match streaming incidents to suspect releases, allowing late data on either side."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from shipmeter.analytics.incidents import (
    SUSPECT_HOURS,
    incident_suspects,
    release_events,
)
from shipmeter.functions.instants import utc_date
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.versions import union_all
from shipmeter.periods import expand_days
from shipmeter.sources.fact_table import DatePartitionedTable, Grain
from shipmeter.sources.tables import Table
from shipmeter.streaming.batches import collect_distinct_days, run_available

_TICKET = ("incident_id", "repository", "opened_at")
_RELEASE = ("repository", "release_id", "released_at")
_REACH_DAYS = math.ceil(SUSPECT_HOURS / 24)


def stream_incident_suspects(
    merges: DataFrame,
    incidents: DataFrame,
    name: str,
    checkpoint_folder: str,
    grain: Grain = "day",
    rule: ReleaseRule = DEFAULT_RULE,
) -> Table:
    """Incrementally maintain `incident_suspects` in the table `name`, and return the table.

    Without a watermark, a stream-stream join would keep both inputs in Spark's state store forever.
    Instead, releases are stored by date in `<name>_releases`, and each batch rematches incidents
    only on days that have new incidents or overlap the suspect window of a new release.
    """
    opened_date = utc_date("opened_at")
    release_date = utc_date("released_at")
    suspects = DatePartitionedTable(merges.sparkSession, name, opened_date, grain)
    releases = DatePartitionedTable(
        merges.sparkSession, f"{name}_releases", release_date, grain
    )

    def process_batch(batch_df: DataFrame, _: int) -> None:
        releases.combine(
            batch_df.dropna(subset="released_at").select(*_RELEASE), DataFrame.distinct
        )
        days = collect_distinct_days(batch_df, opened_date) | expand_days(
            collect_distinct_days(batch_df, release_date), 0, _REACH_DAYS
        )
        incidents_df = batch_df.dropna(subset="incident_id")
        if suspects.exists():
            incidents_df = union_all(suspects.read_around(days), incidents_df)
        is_affected = opened_date.isin(sorted(days))
        matched_df = incident_suspects(
            incidents_df.filter(is_affected).select(*_TICKET).distinct(),
            releases.read_around(expand_days(days, _REACH_DAYS, 0)),
        )
        suspects.replace_partitions(
            union_all(matched_df, incidents_df.filter(~is_affected))
        )

    events_df = union_all(incidents.select(*_TICKET), release_events(merges, rule))
    run_available(events_df, process_batch, suspects, checkpoint_folder)
    return suspects
