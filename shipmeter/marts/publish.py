"""Publish the bridge view and the five marts, and update them incrementally.

Each mart commits its build metadata (its basis) together with its rows: the fact table version,
ownership fingerprint, release rule and as-of date. Comparing these with the current values
determines which dates and teams to recompute. If a job stops between an import and the marts, or
between two marts, no changes are lost: the next run reads them from the fact table's commit log.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Hashable
from concurrent.futures import Future
from datetime import date
from functools import partial
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.marts import deploys, lead_time
from shipmeter.marts.reorganise import BRIDGE, OwnershipState
from shipmeter.marts.stored import (
    TEAM_BUCKETS,
    Basis,
    Scope,
    StoredMart,
    get_affected_dates,
)
from shipmeter.operators.joins import SparseLookup
from shipmeter.operators.teams import build_ownership_prefilter, prepare_owner_lookup
from shipmeter.operators.trailing import DATE, LONG_LOOKBACK_DAYS
from shipmeter.operators.versions import union_all
from shipmeter.periods import expand_days, utc_today
from shipmeter.session import run_concurrently
from shipmeter.sources.fact_table import NULL_PARTITION_DATE, FactTable

T = TypeVar("T")

# Maps each published output to its hours column and, for a daily series, its count column.
OUTPUTS = {
    BRIDGE: (None, None),
    "process_time_history": ("process_time_hour_median", "pr_count"),
    "process_time_by_team_name": ("process_time_hour", None),
    "process_time_history_by_team_name": ("time_to_merge_hours_median", "pr_count"),
    "deploy_count": ("time_to_deploy_hour_median", "deploy_count"),
    "deploy_count_by_team_name": ("time_to_merge_hours_median", "deploy_count"),
}


def publish_marts(
    spark: SparkSession,
    source_database: str,
    mart_database: str,
    today: date | None = None,
    rule: ReleaseRule = DEFAULT_RULE,
    team_buckets: int = TEAM_BUCKETS,
) -> None:
    """Run a full refresh of the bridge and the five marts in `mart_database`.

    They are built from `pull_requests`, `teams` and `teams_to_show` in `source_database`. The
    bridge is a view, so it reflects team imports immediately. Each mart replaces its previous
    version only once it is complete. `team_buckets` applies only to newly created team marts.
    """
    databases = source_database, mart_database
    _MartBuilder(
        spark, *databases, today or utc_today(), rule, team_buckets, in_full=True
    ).run()


def update_marts(
    spark: SparkSession,
    source_database: str,
    mart_database: str,
    today: date | None = None,
    rule: ReleaseRule = DEFAULT_RULE,
    team_buckets: int = TEAM_BUCKETS,
) -> None:
    """Update the marts incrementally, with the same result as `publish_marts`.

    Recomputes the windows that include changed fact days, the dates up to a new `today`, and the
    rows of teams whose repository ownership changed. If nothing changed, nothing is written. A mart
    is fully rebuilt if it is missing, its rule changed, or the fact table has no commit log.
    """
    databases = source_database, mart_database
    _MartBuilder(
        spark, *databases, today or utc_today(), rule, team_buckets, in_full=False
    ).run()


def describe_outputs(spark: SparkSession, mart_database: str) -> DataFrame:
    """Summarise each output: row count, total hours and, for series, date range and total count."""
    summaries = []
    for name, (hours_col, count_col) in OUTPUTS.items():
        measures = [F.lit(name).alias("output_name"), F.count("*").alias("row_count")]
        if count_col:
            measures += [
                F.min(DATE).alias("first_date"),
                F.max(DATE).alias("last_date"),
                F.sum(count_col).alias("count_total"),
            ]
        if hours_col:
            measures.append(F.sum(hours_col).cast("double").alias("hours_total"))
        summaries.append(spark.table(f"{mart_database}.{name}").agg(*measures))
    return union_all(*summaries)


class _MartBuilder:
    """Builds all marts in one run, executing independent jobs concurrently.

    Marts with the same scope share one release scan and one prepared owner lookup and its hot keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        source_database: str,
        mart_database: str,
        today: date,
        rule: ReleaseRule,
        team_buckets: int,
        in_full: bool,
    ) -> None:
        self._spark = spark
        self._databases = (source_database, mart_database)
        self._today, self._rule = today, rule
        self._team_buckets = team_buckets
        self._in_full = in_full
        self._facts = FactTable(spark, f"{source_database}.pull_requests", "month")
        version = self._facts.version()
        self._of_facts = {"facts": version and version.bookmark}
        self._of_releases = {**self._of_facts, "rule": repr(rule), "today": str(today)}
        self._shared: dict[Hashable, Future] = {}

    def run(self) -> None:
        jobs = self._lead_time, self._team_lead_time, self._deploys, self._team_deploys
        run_concurrently(self._spark, *jobs)
        self._ownership().record()

    def _lead_time(self) -> None:
        def compute(scope: Scope, end: date | None) -> DataFrame:
            counts = lead_time.get_lead_time_counts(
                self._facts_in(_expand_scope_to_windows(scope))
            )
            return lead_time.build_lead_time_history(counts, end=end)

        get_end_date = partial(self._facts.last_day, pr.is_human())
        self._keep_series(
            self._mart("process_time_history"), self._of_facts, compute, get_end_date
        )

    def _team_lead_time(self) -> None:
        def compute_detail(scope: Scope) -> DataFrame:
            return lead_time.process_time_by_team_name(
                self._facts_in(scope), self._owners(scope)
            )

        def compute(scope: Scope, end: date | None) -> DataFrame:
            return lead_time.build_team_lead_time_history(
                detail.read_scope(_expand_scope_to_windows(scope)), end=end
            )

        name = f"{self._databases[1]}.process_time_by_team_name"
        layout = pr.merge_day(), self._facts.grain, self._team_buckets
        detail = StoredMart(self._spark, name, *layout)
        basis = self._with_owners(self._of_facts)
        if changes := self._changes(detail, basis):
            detail.correct(compute_detail, *changes, basis)
        else:
            detail.rebuild(compute_detail(Scope()), basis, self._facts.days_covered())
        history = self._mart("process_time_history_by_team_name", self._team_buckets)
        self._keep_series(history, basis, compute, detail.last_day)

    def _deploys(self) -> None:
        def compute(scope: Scope, _: date | None) -> DataFrame:
            return deploys.build_deploy_history(self._releases(scope), self._today)

        self._keep_series(self._mart("deploy_count"), self._of_releases, compute)

    def _team_deploys(self) -> None:
        def compute(scope: Scope, _: date | None) -> DataFrame:
            releases = self._releases(scope)
            owners = self._owners(scope)
            return deploys.build_team_deploy_history(releases, owners, self._today)

        mart = self._mart("deploy_count_by_team_name", self._team_buckets)
        self._keep_series(mart, self._with_owners(self._of_releases), compute)

    def _keep_series(
        self,
        mart: StoredMart,
        basis: Basis,
        compute: Callable[[Scope, date | None], DataFrame],
        get_end_date: Callable[[], date | None] | None = None,
    ) -> None:
        """Refresh a daily series that ends at `get_end_date()` if provided, otherwise today."""
        if not (changes := self._changes(mart, basis)):
            mart.rebuild(compute(Scope(), None), basis)
            return
        if get_end_date:
            old_end, end = mart.last_day(), get_end_date()
        else:
            old_end, end = date.fromisoformat(mart.basis()["today"]), self._today
        changed_days, changed_teams = changes
        dates = get_affected_dates(changed_days, LONG_LOOKBACK_DAYS, old_end, end)
        mart.correct(lambda scope: compute(scope, end), dates, changed_teams, basis)

    def _changes(
        self, mart: StoredMart, basis: Basis
    ) -> tuple[frozenset[date], DataFrame | None] | None:
        """Return the fact days and teams changed since the last build, or None to rebuild fully."""
        stored_basis = mart.basis()
        if self._in_full or stored_basis.get("rule") != basis.get("rule"):
            return None
        if (days := self._facts.days_changed_since(stored_basis.get("facts"))) is None:
            return None
        if stored_basis.get("owners") == basis.get("owners"):
            return frozenset(days), None
        if stored_basis.get("owners") != self._ownership().recorded:
            return None
        return frozenset(days), self._once("moved", self._ownership().moved_teams)

    def _mart(self, name: str, team_buckets: int = 1) -> StoredMart:
        return StoredMart(
            self._spark, f"{self._databases[1]}.{name}", DATE, "month", team_buckets
        )

    def _facts_in(self, scope: Scope) -> DataFrame:
        """Read the facts in `scope`. For a team scope, a two-column scan first finds which days.

        Both scans filter on the teams' repositories, so they skip most of a clustered table.
        """

        def read_team_facts() -> DataFrame:
            prefilter = build_ownership_prefilter(
                scope.of_teams(self._ownership().relation)
            )
            merges = (
                self._on(None).filter(prefilter).select(pr.repository(), "mergedAt")
            )
            days = (
                self._owners(scope)
                .join(merges)
                .select(pr.merge_day())
                .distinct()
                .collect()
            )
            return self._on({day or NULL_PARTITION_DATE for (day,) in days}).filter(
                prefilter
            )

        return (
            self._on(scope.dates)
            if scope.teams is None
            else self._once("facts", read_team_facts)
        )

    def _on(self, days: Collection[date] | None) -> DataFrame:
        return self._facts.read() if days is None else self._facts.merged_on(days)

    def _releases(self, scope: Scope) -> DataFrame:
        def load_releases() -> DataFrame:
            return deploys.prepare_releases(
                self._facts_in(_expand_scope_to_windows(scope)), self._rule
            )

        return self._once(("releases", scope.dates, scope.teams is None), load_releases)

    def _owners(self, scope: Scope) -> SparseLookup:
        def build_lookup() -> SparseLookup:
            repositories = self._on(_expand_scope_to_windows(scope).dates).select(
                pr.repository()
            )
            return prepare_owner_lookup(
                repositories, scope.of_teams(self._ownership().relation)
            )

        return self._once(
            ("owners", scope.dates is None, scope.teams is None), build_lookup
        )

    def _ownership(self) -> OwnershipState:
        return self._once(
            "ownership", lambda: OwnershipState(self._spark, *self._databases)
        )

    def _with_owners(self, basis: Basis) -> Basis:
        return {**basis, "owners": self._ownership().fingerprint}

    def _once(self, key: Hashable, factory: Callable[[], T]) -> T:
        """Memoise `factory()` by `key`. The first thread computes it; the others wait for it."""
        future = Future()
        if self._shared.setdefault(key, future) is future:
            try:
                future.set_result(factory())
            except BaseException as error:
                future.set_exception(error)
        return self._shared[key].result()


def _expand_scope_to_windows(scope: Scope) -> Scope:
    """Expand the scope to include every day in the lookback windows of its dates."""
    if scope.dates is None:
        return scope
    return Scope(
        frozenset(expand_days(scope.dates, LONG_LOOKBACK_DAYS, 0)), scope.teams
    )
