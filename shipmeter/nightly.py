"""Nightly pipeline that incrementally imports archived API responses and refreshes the marts."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date, timedelta

from pyspark.sql import DataFrame

from shipmeter.errors import LoadError
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.ingest.catch_up import DayReport, catch_up
from shipmeter.ingest.pull_requests import (
    ImportFailed,
    ImportReport,
    import_pull_requests,
)
from shipmeter.ingest.teams import import_teams
from shipmeter.marts.publish import update_marts
from shipmeter.marts.stored import TEAM_BUCKETS
from shipmeter.periods import Moment, Period, utc_today
from shipmeter.sources.archives import Archive
from shipmeter.sources.fact_table import FactTable, Grain
from shipmeter.sources.tables import Table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class NightlyReport:
    """Result of a nightly import. `failure` is set if the import failed and changed nothing."""

    found: ImportReport
    failure: str | None = None
    earlier_days: Sequence[DayReport] = ()

    @property
    def import_ok(self) -> bool:
        """Whether the run's date range was reloaded successfully."""
        return self.failure is None


def nightly_refresh(
    search_pages: Archive | DataFrame,
    team_pages: DataFrame,
    source_database: str,
    mart_database: str,
    *,
    start: Moment | None = None,
    organisation: str | None = None,
    today: date | None = None,
    rule: ReleaseRule = DEFAULT_RULE,
    grain: Grain = "day",
    team_buckets: int = TEAM_BUCKETS,
    strict: bool = True,
) -> None:
    """Import the teams, reload the merges from `start` to today's midnight, then update the marts.

    Every stage is idempotent, so an interrupted job can be rerun from the start. If an import
    fails, the marts are left unchanged.
    """
    spark = team_pages.sparkSession
    today = today or utc_today()
    teams = Table(spark, f"{source_database}.teams")
    import_teams(team_pages, teams)
    if not teams.exists():
        raise LoadError(f"there is no good team listing and no earlier {teams.name}")
    facts = FactTable(spark, f"{source_database}.pull_requests", grain)
    import_pull_requests(
        search_pages,
        facts,
        start=start,
        organisation=organisation,
        today=today,
        strict=strict,
    )
    update_marts(spark, source_database, mart_database, today, rule, team_buckets)


def run_nightly_refresh(
    archive: Archive,
    source_database: str,
    mart_database: str,
    *,
    organisation: str | None = None,
    today: date | None = None,
    rule: ReleaseRule = DEFAULT_RULE,
    strict: bool = True,
    look_back: int = 0,
) -> NightlyReport:
    """Reload yesterday's merges, then update the marts even if the import fails.

    The deploy series extend to today, so they must advance even when the facts are unchanged. A
    failed import is reported, and that day's data is unchanged until a later import reloads it.
    `look_back` is the number of days before yesterday to backfill with `catch_up`. The run is
    idempotent and safe to retry after an interruption.
    """
    today = today or utc_today()
    facts = FactTable(archive.spark, f"{source_database}.pull_requests")
    import_options = {"organisation": organisation, "today": today, "strict": strict}
    try:
        report = NightlyReport(import_pull_requests(archive, facts, **import_options))
    except ImportFailed as exc:
        log.error("the import of %s failed: %s", today, exc)
        report = NightlyReport(exc.report, str(exc))
    if look_back:
        backfill_period = Period.of(
            today - timedelta(days=1 + look_back), today - timedelta(days=2)
        )
        report = replace(
            report, earlier_days=catch_up(archive, facts, backfill_period, organisation)
        )
    update_marts(archive.spark, source_database, mart_database, today, rule)
    return report
