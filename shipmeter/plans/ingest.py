"""Plans that read, import and audit a snapshot's archived pages and load files."""

from __future__ import annotations

import json
import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType

from shipmeter.functions import pull_request as pr
from shipmeter.ingest import (
    catch_up,
    edits,
    limits,
    load_files,
    promotion,
    runs,
    screening,
    search_audit,
    teams,
)
from shipmeter.ingest import pull_requests as importer
from shipmeter.ingest.quarantine import Quarantine
from shipmeter.ingest.register import PageRegister
from shipmeter.operators.versions import union_all
from shipmeter.periods import Period, to_instant
from shipmeter.plans import defaults
from shipmeter.plans.snapshot import Sandbox, Snapshot
from shipmeter.schemas import INSTANT, INTEGER, PULL_REQUEST_COLUMNS, TEXT, record
from shipmeter.session import checkpoint
from shipmeter.sources import inference, ndjson, pages
from shipmeter.sources.archives import PageDeliveries
from shipmeter.sources.fact_table import Grain

log = logging.getLogger(__name__)

# Sandbox runs work on a copy, so they load whatever responses exist, even if there are none.
_UNGUARDED = {"strict": False, "need_pages": False}

# Output schema after appending new fields. A field that is absent from every file reads as null.
_APPENDED_VIEW = record(
    id=TEXT,
    mergedAt=INSTANT,
    reviews=record(totalCount=INTEGER, approvedCount=INTEGER),
    changedFiles=INTEGER,
    updatedAt=INSTANT,
    locked=BooleanType(),
    coverageDelta=DoubleType(),
)


def read_pr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse archived search results into typed rows and quarantine invalid pages."""
    sandbox = Sandbox(spark, folder)
    pages_df = sandbox.page_files("pr_search_pages")
    validated_df = pages.parse_search_pages(pages_df, pages.node_fields("number"))
    Quarantine(sandbox.table("pr_search_pages")).record_invalid_pages(
        validated_df, "read"
    )
    return pages.pull_request_rows(pages.parse_search_pages(pages_df))


def read_team_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Parse archived team pages into team-repository rows and quarantine invalid pages."""
    sandbox = Sandbox(spark, folder)
    parsed_df = pages.parse_team_pages(sandbox.page_files("team_pages"))
    Quarantine(sandbox.table("team_pages")).record_invalid_pages(parsed_df, "read")
    return pages.team_repository_rows(parsed_df)


def validate_pr_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return each search page's validation status and quarantine pages that are not `ok`."""
    sandbox = Sandbox(spark, folder)
    validated_df = checkpoint(screening.validate_pages(sandbox.read("pr_search_pages")))
    Quarantine(sandbox.table("pr_search_pages")).record_invalid_pages(
        validated_df, "validation"
    )
    return validated_df.drop("body")


def cap_nested_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Write all nodes with their lists truncated to the request limits and report truncations."""
    sandbox = Sandbox(spark, folder)
    return union_all(
        limits.cap_search_nodes(
            sandbox.read("pr_search_pages"), sandbox.table("capped_search_nodes")
        ),
        limits.cap_team_nodes(
            sandbox.read("team_pages"), sandbox.table("capped_team_nodes")
        ),
    )


def search_chain_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether every page of each search was archived."""
    return search_audit.search_chain_audit(
        Snapshot(spark, folder).read("pr_search_pages")
    )


def uncovered_merge_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Find merge-time ranges that need refetching because no complete search covers them."""
    return search_audit.uncovered_merge_ranges(
        Snapshot(spark, folder).read("pr_search_pages")
    )


def archive_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each run's delivery of search pages to show which reloads still need it."""
    sandbox = Sandbox(spark, folder)
    pages_df = sandbox.read("pr_search_pages")
    archive = PageDeliveries.create(
        pages_df, f"{sandbox.home}/archive", F.col("run_id")
    )
    return PageRegister(sandbox.table("pull_requests")).inventory(archive)


def import_run_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report what each logged import run requested, fetched and failed to fetch."""
    snapshot = Snapshot(spark, folder)
    return runs.import_run_report(
        snapshot.read("import_runs"), snapshot.read("pr_search_pages")
    )


def import_pull_requests_daily(
    spark: SparkSession,
    folder: str,
    today: date = defaults.DAILY_IMPORT_DAY,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Reload yesterday's merges and return the fact table, unchanged if the import failed."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    pages_df = sandbox.read("pr_search_pages")
    try:
        importer.import_pull_requests(
            pages_df, table, organisation=organisation, today=today
        )
    except importer.ImportFailed as exc:
        log.error("the import failed: %s", exc)
    return table.read()


def catch_up_missed_days(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.BACKFILL_PERIOD,
    today: date = defaults.DAILY_IMPORT_DAY,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Run catch-up for `period` on the pages fetched before `today`, then again on all pages.

    Return the outcome per run and date, with that date's row and review counts after the run.
    """
    sandbox, results = Sandbox(spark, folder), []
    table = sandbox.fact_table(grain)
    for run, archive in enumerate(
        sandbox.growing_archive(map(to_instant, (today, date.max))), 1
    ):
        reports = catch_up.catch_up(archive, table, period, organisation)
        reports_col = F.from_json(
            F.lit(
                json.dumps(
                    [{"run": run, **vars(report)} for report in reports], default=str
                )
            ),
            "array<struct<run int, date date, outcome string, covered_share double>>",
        )
        merges_by_date = table.merged_on(period.days()).groupBy(
            pr.merge_day().alias("date")
        )
        totals_df = merges_by_date.agg(
            F.count("*").alias("row_count"),
            F.sum("reviews.totalCount").alias("review_count"),
        )
        days_df = spark.range(0, 1, 1, 1).select(F.inline(reports_col))
        stats_df = days_df.join(totals_df, "date", "left").select(
            *days_df.columns, *totals_df.columns[1:]
        )
        results.append(checkpoint(stats_df.fillna(0)))
    return union_all(*results)


def backfill_pull_requests(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.BACKFILL_PERIOD,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Backfill `period` week by week from the available responses and return the fact table."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    pages_df = sandbox.read("pr_search_pages")
    importer.backfill_pull_requests(
        pages_df,
        table,
        start=period.start,
        end=period.end,
        organisation=organisation,
        **_UNGUARDED,
    )
    return table.read()


def reindex_pull_requests(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.REINDEX_PERIOD,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Rebuild the fact table in staging, inspect and promote it, and return the live table."""
    sandbox = Sandbox(spark, folder)
    live_table = sandbox.fact_table(grain)
    pages_df = sandbox.read("pr_search_pages")
    sandbox.fact_table(grain, live_table.staging().short_name)
    importer.import_pull_requests(
        pages_df,
        live_table,
        start=period.start,
        end=period.end,
        organisation=organisation,
        reindex=True,
        **_UNGUARDED,
    )
    promotion.inspect_rebuild(live_table)
    promotion.promote_rebuild(live_table)
    return live_table.read()


def replay_import_runs(
    spark: SparkSession,
    folder: str,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Replay all logged import runs and return the fact rows with their run IDs."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    pages_df = sandbox.read("pr_search_pages")
    skipped_df = runs.replay_import_runs(
        sandbox.read("import_runs"), pages_df, table, organisation
    )
    sandbox.table("skipped_runs", skipped_df)
    return table.read_stored().select(
        "id", "title", "mergedAt", F.col(runs.REPLAYED_RUN).alias("run_id")
    )


def pull_request_edit_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write every fetched version of each pull request and return the change history."""
    sandbox = Sandbox(spark, folder)
    history_table = sandbox.table("pull_request_edit_history")
    edits.store_edit_history(sandbox.read("pr_search_pages"), history_table)
    return history_table.read().select(
        "id", "version", "valid_from", "valid_to", "changed_columns", "is_release"
    )


def import_teams(spark: SparkSession, folder: str) -> DataFrame:
    """Load the latest valid team listing and return the teams table."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.table("teams", sandbox.read("teams"))
    report = teams.import_teams(sandbox.read("team_pages"), table)
    sandbox.table("failed_listings", report.failed_listings)
    return table.read()


def load_ndjson_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load the NDJSON files into a new table and return it, skipping files with invalid lines."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.table("loaded_pull_requests")
    load_files.load_ndjson(sandbox.load_files(), table)
    return table.read().select("file_id", *PULL_REQUEST_COLUMNS)


def infer_load_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Infer the fields and types of each load file."""
    return inference.infer_file_fields(Snapshot(spark, folder).read("pr_load_lines"))


def append_with_new_fields(
    spark: SparkSession, folder: str, grain: Grain = defaults.GRAIN
) -> DataFrame:
    """Append load files to the fact table with schema evolution and return the expected fields."""
    sandbox = Sandbox(spark, folder)
    table = sandbox.fact_table(grain)
    load_files.append_with_new_fields(sandbox.read("pr_load_lines"), table)
    flat_columns = (
        "reviews.*" if name == "reviews" else name for name in _APPENDED_VIEW.names
    )
    return table.read().to(_APPENDED_VIEW).select(*flat_columns)


def export_ndjson(spark: SparkSession, folder: str) -> DataFrame:
    """Export the fact table as NDJSON load files and read each `line` back with its `id`."""
    sandbox = Sandbox(spark, folder)
    export_path = f"{sandbox.home}/export"
    ndjson.write_ndjson(sandbox.pull_requests, export_path)
    lines_df = spark.read.text(export_path).toDF("line")
    return lines_df.select(
        F.from_json("line", record(id=TEXT))["id"].alias("id"), "line"
    )
