"""Report on and replay the runs in the importer's run log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import (
    add_days,
    date_array,
    parse_moment,
    utc_date,
    utc_midnight,
)
from shipmeter.ingest import screening
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.schemas import PULL_REQUEST_COLUMNS
from shipmeter.session import checkpoint
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.pages import is_valid, node_fields, parse_search_pages
from shipmeter.sources.tables import internal_column_name

# Internal column with the source run of each replayed row, hidden from readers of the fact table.
REPLAYED_RUN = internal_column_name("run_id")

LIVE_TARGET = "pull_requests"
STAGING_TARGET = "pull_requests_reindex"


def resolve_runs(runs: DataFrame) -> DataFrame:
    """Resolve each run's raw settings into its time range and target table.

    The end defaults to the UTC midnight before the run started, and the start defaults to one day
    before the end. If either date cannot be parsed, both bounds are null.
    """
    start_text, end_text = (
        F.nullif(name, F.lit("")) for name in ("start_date", "end_date")
    )
    midnight = utc_midnight(utc_date("started_at"))
    end = F.when(end_text.isNull(), midnight).otherwise(parse_moment(end_text))
    start = F.when(start_text.isNull(), add_days("end", -1)).otherwise(
        parse_moment(start_text)
    )
    has_valid_dates = F.col("start").isNotNull() & F.col("end").isNotNull()
    target = F.when(F.col("use_reindex_table") == "1", STAGING_TARGET).otherwise(
        LIVE_TARGET
    )
    return (
        runs.withColumn("end", end)
        .withColumn("start", start)
        .select(
            "run_id",
            "started_at",
            F.when(has_valid_dates, F.col("start")).alias("range_start"),
            F.when(has_valid_dates, F.col("end")).alias("range_end"),
            target.alias("target"),
        )
    )


def import_run_report(runs: DataFrame, pages: DataFrame) -> DataFrame:
    """Return one row per run with its range, target table, and fetch and failure counts."""
    parsed = parse_search_pages(pages, node_fields("id"))
    parsed = checkpoint(parsed.select(*screening.REQUEST_KEY, "status", "nodes.id"))
    request_stats = parsed.groupBy(*screening.REQUEST_KEY).agg(
        F.count("*").alias("pages"),
        F.count_if(~is_valid()).alias("invalid"),
        F.sum(F.array_size("id")).alias("nodes"),
    )
    run_stats = request_stats.groupBy("run_id").agg(
        F.sum("pages").alias("page_count"),
        F.sum("invalid").alias("invalid_pages"),
        F.count_if(F.col("invalid") == F.col("pages")).alias("failed_requests"),
        F.sum("nodes").alias("node_count"),
    )
    id_counts = (
        parsed.select("run_id", F.explode("id").alias("id"))
        .groupBy("run_id")
        .agg(F.count_distinct("id").alias("id_count"))
    )
    resolved = resolve_runs(runs).drop("started_at")
    return (
        resolved.join(run_stats, "run_id", "left")
        .join(id_counts, "run_id", "left")
        .fillna(0)
    )


def replay_import_runs(
    runs: DataFrame, pages: DataFrame, table: FactTable, organisation: str | None = None
) -> DataFrame:
    """Update `table` to the state that applying the logged runs in order would produce.

    Each run overwrites its range, so the rows for a timestamp come from the latest run that covers
    it. All runs are resolved together, and each partition is written once. Replayed rows are stored
    with their run id. Returns the skipped runs, each with its `reason`.
    """
    entries = checkpoint(
        screening.screen_pages(pages, *screening.REQUEST_KEY).drop("body")
    )
    validated_runs = checkpoint(_with_skip_reason(resolve_runs(runs), entries))
    coverage = checkpoint(_runs_by_day(validated_runs.filter(F.col("reason").isNull())))

    fetched = entries.filter(screening.is_usable() & pr.in_organisation(organisation))
    in_run_range = _with_covering_runs(fetched, coverage).filter(
        F.array_contains("covering", F.col("run_id"))
    )
    latest_per_run = screening.get_latest_versions(in_run_range, "run_id")
    rows = (
        _with_covering_runs(latest_per_run, coverage)
        .filter(F.get("covering", 0) == F.col("run_id"))
        .select(*PULL_REQUEST_COLUMNS, F.col("run_id").alias(REPLAYED_RUN))
    )
    affected_partitions = table.partitions_for(
        row.day for row in coverage.select("day").collect()
    )
    if table.exists():
        existing = table.read_partitions(affected_partitions & table.partitions())
        unchanged = _with_covering_runs(existing, coverage).filter(
            F.get("covering", 0).isNull()
        )
        rows = union_all(unchanged.drop("covering"), rows)
    table.replace_partitions(rows, affected_partitions, spread=len(affected_partitions))
    return validated_runs.filter(F.col("reason").isNotNull()).select("run_id", "reason")


def _with_skip_reason(runs: DataFrame, entries: DataFrame) -> DataFrame:
    requests_by_run = screening.requests(entries).groupBy("run_id")
    run_status = requests_by_run.agg(F.bool_and("answered").alias("answered"))
    reason = (
        F.when(F.col("target") == STAGING_TARGET, "staging_target")
        .when(F.col("range_start").isNull(), "unreadable_date")
        .when(F.col("answered").isNull(), "no_pages")
        .when(~F.col("answered"), "failed_request")
    )
    return runs.join(run_status, "run_id", "left").withColumn("reason", reason)


def _runs_by_day(runs: DataFrame) -> DataFrame:
    """Return one row per `day` with the `runs` whose range overlaps it, latest first."""
    days = F.explode(date_array(utc_date("range_start"), utc_date("range_end")))
    run = F.struct("started_at", "run_id", "range_start", "range_end")
    latest_first = F.sort_array(F.collect_list(run), asc=False)
    return runs.withColumn("day", days).groupBy("day").agg(latest_first.alias("runs"))


def _with_covering_runs(df: DataFrame, coverage: DataFrame) -> DataFrame:
    """Add `covering`, the ids of the runs whose range contains the merge time, latest first."""
    by_day = coverage.toDF("_day", "_runs")
    candidates = lookup_join(
        df.withColumn("_day", pr.merge_day()), by_day, ["_day"], "left"
    )
    covering_runs = F.filter(
        "_runs",
        lambda run: F.col("mergedAt").between(run["range_start"], run["range_end"]),
    )
    return candidates.withColumn("covering", covering_runs["run_id"]).drop(
        "_day", "_runs"
    )
