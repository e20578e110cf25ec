"""The states in which pull requests were fetched, which explain why a re-import changes figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.ingest import screening
from shipmeter.ingest.quarantine import Quarantine
from shipmeter.operators.asof import with_next_event
from shipmeter.schemas import PULL_REQUEST_COLUMNS
from shipmeter.session import checkpoint
from shipmeter.sources.pages import is_valid
from shipmeter.sources.tables import Table


def store_edit_history(
    pages: DataFrame, table: Table, rule: ReleaseRule = DEFAULT_RULE
) -> None:
    """Overwrite `table` with the `edit_history` of search pages and quarantine invalid entries."""
    entries = checkpoint(screening.screen_pages(pages))
    Quarantine(table).record(entries.filter(~is_valid()), "history")
    snapshots = screening.get_latest_versions(
        entries.filter(screening.is_usable()), "fetched_at"
    )
    table.replace(edit_history(checkpoint(snapshots), rule))


def edit_history(snapshots: DataFrame, rule: ReleaseRule = DEFAULT_RULE) -> DataFrame:
    """Build an SCD Type 2 history with one row per `version` of each pull request.

    `snapshots` must be unique on `id` and `fetched_at`. A version lasts from `valid_from` until any
    column changes, so reverting to an earlier state creates a new version. An as-of join filters
    out unchanged snapshots, so only the changed rows of each id need sorting.
    """
    snapshots_with_age = snapshots.withColumn("age", -F.unix_micros("fetched_at"))
    states = snapshots_with_age.select("age", *PULL_REQUEST_COLUMNS)
    with_previous = with_next_event(
        snapshots_with_age, states, ["id"], "age", "before", strictly_later=True
    )
    previous = F.col("before")
    changed_columns = (
        F.when(previous.isNotNull() & ~previous[name].eqNullSafe(F.col(name)), name)
        for name in PULL_REQUEST_COLUMNS
        if name != "id"
    )
    version_window = Window.partitionBy("id").orderBy("fetched_at")
    return (
        with_previous.withColumn(
            "changed_columns", F.array_compact(F.array(*changed_columns))
        )
        .filter(previous.isNull() | (F.array_size("changed_columns") > 0))
        .select(
            *PULL_REQUEST_COLUMNS,
            F.row_number().over(version_window).alias("version"),
            F.col("fetched_at").alias("valid_from"),
            F.lead("fetched_at").over(version_window).alias("valid_to"),
            "changed_columns",
            rule.matches().eqNullSafe(True).alias("is_release"),
        )
    )
