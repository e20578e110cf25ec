"""Automatically detect and reload days affected by failed nightly runs or late-arriving pages.

The daily import processes each day once. If its search failed, or some pages reach the archive
weeks later, that day's data stays incorrect. The page register shows which days the archive now
fully covers without rereading old files, and a table property records a fingerprint of the archive
units from which this job last loaded each day. Fully covered days whose fingerprint has changed are
reloaded in a single commit that also updates the property.

These reloads are not reviewed manually, so validation is stricter than for an import: the entire
day must be covered by *complete* searches. A search is complete if it has a valid first and last
page, and a valid page for every request that was saved or that another page's cursor points to.
Responses without request metadata do not record the searched range, so they never count as coverage.
"""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass
from datetime import date, datetime, time
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import (
    MICROS_PER_SECOND,
    SECONDS_PER_DAY,
    date_array,
    utc_date,
)
from shipmeter.ingest import screening
from shipmeter.ingest.register import PageRegister
from shipmeter.operators.intervals import merge_intervals
from shipmeter.periods import Period
from shipmeter.schemas import PULL_REQUEST_COLUMNS
from shipmeter.session import run_concurrently
from shipmeter.sources.archives import UNIT, Archive, as_archive
from shipmeter.sources.fact_table import FactTable

log = logging.getLogger(__name__)

_LOADED_FROM = "shipmeter.catch_up"
_MICROS_PER_DAY = SECONDS_PER_DAY * MICROS_PER_SECOND


@dataclass(frozen=True)
class DayReport:
    """The catch-up outcome for one day and the fraction of it covered by complete searches."""

    date: date
    outcome: Literal["reloaded", "current", "incomplete"]
    covered_share: float


def catch_up(
    pages: Archive | DataFrame,
    table: FactTable,
    period: Period,
    organisation: str | None = None,
) -> list[DayReport]:
    """Reload each UTC day overlapping `period` that is fully covered and has changed source data.

    A day that this job has never loaded counts as changed. Manual corrections made after a load are
    preserved until more merges arrive for that day. Nothing is written if no day needs reloading,
    so the job is idempotent and safe to rerun after an interruption.
    """
    archive = as_archive(pages)
    days = sorted(period.days())
    full_day_period = Period.of(days[0], datetime.combine(days[-1], time.max))
    units, requests = PageRegister(table).overview(archive, full_day_period)
    daily_coverage, fingerprints = run_concurrently(
        table.spark,
        lambda: _coverage_by_day(requests, full_day_period),
        lambda: _fingerprints(units, full_day_period),
    )

    load_state = table.get_property(_LOADED_FROM) or {}
    stale_days = {}
    reports = []
    for day in days:
        coverage, source_state = daily_coverage.get(day, 0.0), [
            organisation,
            fingerprints.get(day),
        ]
        if coverage < 1:
            outcome = "incomplete"
        elif load_state.get(str(day)) == source_state:
            outcome = "current"
        else:
            outcome, stale_days[day] = "reloaded", source_state
        reports.append(DayReport(day, outcome, coverage))
    if stale_days:
        updated_state = load_state | {
            str(day): source_state for day, source_state in stale_days.items()
        }
        table.replace_days(
            _read_merges_for_days(stale_days, archive, units, organisation),
            stale_days,
            {_LOADED_FROM: updated_state},
        )
        log.info(
            "reloaded %d of %d days into %s", len(stale_days), len(days), table.name
        )
    return reports


def _complete_searches(requests: DataFrame) -> DataFrame:
    has_valid_page = F.col("valid_pages") > 0
    has_next = F.col("pageInfo.hasNextPage").eqNullSafe(True)
    first_cursor = F.lit(None)
    next_cursor = F.when(has_valid_page & has_next, F.col("pageInfo.endCursor"))
    required_cursors = requests.withColumn(
        "cursor", F.explode(F.array(first_cursor, "after_cursor", next_cursor))
    )
    cursor_status = required_cursors.groupBy("search_id", "cursor").agg(
        F.bool_or(
            has_valid_page & F.col("cursor").eqNullSafe(F.col("after_cursor"))
        ).alias("answered"),
        F.bool_or(has_valid_page & ~has_next).alias("ends"),
    )
    is_complete = (F.bool_and("answered") & F.bool_or("ends")).alias("complete")
    return cursor_status.groupBy("search_id").agg(is_complete).filter("complete")


def _coverage_by_day(requests: DataFrame, period: Period) -> dict[date, float]:
    """Return the fraction of each day in `period` that is covered by complete searches."""
    range_start = F.greatest("merged_from", F.lit(period.start)).alias("first")
    range_end = F.least("merged_to", F.lit(period.end)).alias("last")
    period_requests = requests.filter(period.overlaps("merged_from", "merged_to"))
    intervals = (
        period_requests.select("search_id", range_start, range_end)
        .filter("first <= last")
        .distinct()
    )
    covered_intervals = intervals.join(
        _complete_searches(requests).hint("merge"), "search_id", "left_semi"
    )

    exploded_by_day = covered_intervals.withColumn(
        "day", F.explode(date_array(utc_date("first"), utc_date("last")))
    )
    day_start = F.unix_date("day").cast("long") * _MICROS_PER_DAY
    daily_intervals = exploded_by_day.select(
        "day",
        F.greatest(F.unix_micros("first"), day_start).alias("start"),
        F.least(F.unix_micros("last") + 1, day_start + _MICROS_PER_DAY).alias("end"),
    )
    coverage = F.sum(F.col("end") - F.col("start")) / _MICROS_PER_DAY
    return dict(
        merge_intervals(daily_intervals, ["day"]).groupBy("day").agg(coverage).collect()
    )


def _fingerprints(units: DataFrame, period: Period) -> dict[date, str]:
    """Return, for each day in `period`, a fingerprint of the archive units holding its merges."""
    unit_days = units.select(UNIT, F.explode("merge_days").alias("day"))
    period_unit_days = unit_days.filter(
        F.col("day").between(period.start.date(), period.end.date())
    )
    fingerprint = F.sum(F.xxhash64(UNIT).cast("decimal(20,0)")).cast("string")
    return dict(period_unit_days.groupBy("day").agg(fingerprint).collect())


def _read_merges_for_days(
    days: Collection[date], archive: Archive, units: DataFrame, organisation: str | None
) -> DataFrame:
    """Read the latest version of each pull request merged on the given days.

    Rows are deduplicated within each day, so it does not matter which days are loaded together.
    """
    matching_units = units.filter(
        F.exists("merge_days", lambda day: day.isin(sorted(days)))
    )
    entries = screening.screen_pages(
        archive.read(matching_units.withColumn("is_new", F.lit(False)))
    )
    usable_entries = entries.filter(
        screening.is_usable() & pr.in_organisation(organisation)
    )
    matching_entries = usable_entries.withColumn("day", pr.merge_day()).filter(
        F.col("day").isin(sorted(days))
    )
    return screening.get_latest_versions(matching_entries, "day").select(
        *PULL_REQUEST_COLUMNS
    )
