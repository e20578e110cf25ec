"""Loading merged pull requests from saved search pages: daily, as a backfill, or as a rebuild.

An import replaces a range of merge times, so running it again gives the same table. All pages are
judged before the table is touched. Unless `strict` is turned off, it fails if part of the range was
searched only by searches with a request that was never answered. It also fails if no page at all is
valid, unless `need_pages` is turned off; the range then ends up empty.

Pages come as rows, or as `PageFiles`, of which an import opens only the new ones and those with
merges in its range.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.errors import LoadError
from shipmeter.functions import pull_request as pr
from shipmeter.ingest import screening
from shipmeter.ingest.promotion import stage_rebuild
from shipmeter.ingest.register import COUNTS, PageRegister
from shipmeter.operators.intervals import merge_intervals
from shipmeter.periods import Moment, Period, to_instant
from shipmeter.schemas import PULL_REQUEST_COLUMNS
from shipmeter.session import checkpoint, scratch_folder, run_concurrently
from shipmeter.sources.archives import Archive, as_archive
from shipmeter.sources.fact_table import FactTable

log = logging.getLogger(__name__)

SLICE_DAYS = 7


@dataclass(frozen=True)
class ImportReport:
    """Summary counts for an import. Invalid pages and unusable nodes go to the quarantine table.

    `failed_requests` counts the requests that overlap the period and have no valid page.
    """

    period: Period
    valid_pages: int
    invalid_pages: int
    unusable_nodes: int
    failed_requests: int
    nodes_in_period: int


class ImportFailed(LoadError):
    """Raised when reloading the range would lose merges. The table is left unchanged."""

    def __init__(self, reason: str, table: FactTable, report: ImportReport) -> None:
        super().__init__(
            f"{reason}; {report.failed_requests} requests for it failed, and {table.name} is kept"
        )
        self.report = report


def import_pull_requests(
    pages: Archive | DataFrame,
    table: FactTable | None = None,
    *,
    start: Moment | None = None,
    end: Moment | None = None,
    organisation: str | None = None,
    today: date | None = None,
    reindex: bool = False,
    strict: bool = True,
    need_pages: bool = True,
) -> ImportReport:
    """Reload the pull requests merged from `start` to `end` (yesterday by default) into `table`.

    The table defaults to `pull_requests` in the current database. With `reindex`, it is left
    unchanged and its staging table is dropped and rebuilt, ready for `promote_rebuild`.
    """
    archive = as_archive(pages)
    period = Period.of(start, end, today)
    table = table or FactTable(archive.spark, "pull_requests")
    target = table.staging() if reindex else table
    pull_requests, report = _validate_and_deduplicate(
        archive, target, period, organisation, strict, need_pages
    )
    if reindex:
        stage_rebuild(pull_requests, table)
    else:
        table.replace_range(pull_requests, period)
    return report


def backfill_pull_requests(
    pages: Archive | DataFrame,
    table: FactTable,
    *,
    start: Moment,
    end: Moment,
    organisation: str | None = None,
    resume_key: str | None = None,
    strict: bool = True,
    need_pages: bool = True,
) -> ImportReport:
    """Backfill a long range in weekly slices, newest first, so that recent charts recover first.

    Rows are deduplicated over the whole range before it is split, and each slice is reloaded
    independently, so an interrupted backfill is always safe to restart. A rerun with the same
    `resume_key` also skips completed slices.
    """
    archive = as_archive(pages)
    period = Period.of(start, end)
    pull_requests, report = _validate_and_deduplicate(
        archive, table, period, organisation, strict, need_pages
    )
    progress_key = f"shipmeter.backfill.{resume_key}.{period.label}"
    completed_from = table.get_property(progress_key) if resume_key else None
    pending_slices = [
        time_slice
        for time_slice in period.slices(SLICE_DAYS)
        if completed_from is None or time_slice.start < to_instant(completed_from)
    ]
    with scratch_folder(table.spark, "backfill") as temp_dir:
        rows_by_week = pull_requests.select("*", pr.merge_period("week")).hint(
            "rebalance", "week_start"
        )
        rows_by_week.write.partitionBy("week_start").parquet(f"{temp_dir}/rows")
        staged_rows = table.spark.read.schema(rows_by_week.schema).parquet(
            f"{temp_dir}/rows"
        )
        for time_slice in pending_slices:
            first_week = F.trunc(F.lit(time_slice.start.date()), "week")
            slice_rows = staged_rows.filter(
                F.col("week_start").between(first_week, time_slice.end.date())
            )
            table.replace_range(slice_rows.drop("week_start"), time_slice)
            if resume_key:
                table.set_property(progress_key, time_slice.start.isoformat())
            log.info(
                "loaded %s to %s into %s", time_slice.start, time_slice.end, table.name
            )
    return report


def _validate_and_deduplicate(
    archive: Archive,
    table: FactTable,
    period: Period,
    organisation: str | None,
    strict: bool,
    need_pages: bool,
) -> tuple[DataFrame, ImportReport]:
    """Quarantine invalid entries and return the latest version of each matching pull request."""
    register = PageRegister(table)
    scan = register.survey(archive, period)
    is_usable_in_period = screening.is_usable() & period.contains("mergedAt")
    matching_entries = scan.entries.filter(
        is_usable_in_period & pr.in_organisation(organisation)
    )
    totals = scan.units.agg(*(F.coalesce(F.sum(name), F.lit(0)) for name in COUNTS))
    _, (failed_requests, has_gap), counts, node_count = run_concurrently(
        table.spark,
        lambda: register.enter(scan),
        lambda: _check_failed_requests(scan.requests, period, strict),
        totals.first,
        matching_entries.count,
    )
    report = ImportReport(period, *counts, failed_requests, node_count)
    log.info("import into %s: %s", table.name, report)
    if need_pages and not report.valid_pages:
        raise ImportFailed("there is no valid search page", table, report)
    if has_gap:
        raise ImportFailed(
            "only failed searches cover a part of the range", table, report
        )
    return (
        screening.get_latest_versions(matching_entries).select(*PULL_REQUEST_COLUMNS),
        report,
    )


def _check_failed_requests(
    saved_requests: DataFrame, period: Period, strict: bool
) -> tuple[int, bool]:
    """Count failed requests in `period` and, if `strict`, check for a resulting coverage gap."""
    requests = saved_requests.groupBy("search_id", "after_cursor").agg(
        (F.sum("valid_pages") == 0).alias("failed"),
        F.bool_or(period.overlaps("merged_from", "merged_to")).alias("in_period"),
    )
    failed_in_period = F.col("failed") & F.col("in_period")
    searches = requests.groupBy("search_id").agg(
        F.count_if(failed_in_period).alias("missed"),
        *(F.bool_or(name).alias(name) for name in ("failed", "in_period")),
    )
    failed_count, has_failed_search = searches.agg(
        F.sum("missed"), F.bool_or(failed_in_period)
    ).first()
    return failed_count or 0, bool(strict and has_failed_search) and _has_coverage_gap(
        searches, saved_requests, period
    )


def _has_coverage_gap(searches: DataFrame, requests: DataFrame, period: Period) -> bool:
    """Return whether any part of `period` is covered only by failed searches."""
    intervals = requests.filter(period.overlaps("merged_from", "merged_to")).select(
        "search_id",
        F.unix_micros(F.greatest("merged_from", F.lit(period.start))).alias("start"),
        (F.unix_micros(F.least("merged_to", F.lit(period.end))) + 1).alias("end"),
    )
    intervals = intervals.filter(F.col("start") < F.col("end")).distinct()
    flagged_intervals = checkpoint(
        intervals.join(searches.select("search_id", "failed"), "search_id")
    )
    successful_intervals = flagged_intervals.filter("NOT failed").withColumn(
        "sign", F.lit(-1)
    )
    coverage = merge_intervals(
        flagged_intervals.withColumn("sign", F.lit(1)).union(successful_intervals),
        ["sign"],
    )
    return bool(
        coverage.agg(F.sum(F.col("sign") * (F.col("end") - F.col("start")))).first()[0]
    )
