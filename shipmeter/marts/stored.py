"""Mart tables that store their build metadata and rewrite only the affected partitions."""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.periods import Period, expand_days
from shipmeter.schemas import TEAM
from shipmeter.sources.commit_log import Change
from shipmeter.sources.fact_table import DatePartitionedTable, Grain

# Number of team hash buckets per date, so that updating a team rewrites only its bucket.
TEAM_BUCKETS = 16

_BASIS = "shipmeter.mart.basis"

Basis = Mapping[str, str | None]


@dataclass(frozen=True)
class Scope:
    """A subset of a mart's rows, filtered by `dates` and `teams`. None means no filter."""

    dates: frozenset[date] | None = None
    teams: DataFrame | None = None

    def of_teams(self, df: DataFrame, how: str = "left_semi") -> DataFrame:
        """Filter `df` to the scope's teams, or exclude them with `left_anti`."""
        return df if self.teams is None else lookup_join(df, self.teams, [TEAM], how)


def get_affected_dates(
    changed_days: Collection[date],
    lookback: int,
    old_end: date | None,
    end: date | None,
) -> frozenset[date]:
    """Return the dates whose window includes a changed day, or that a new `end` adds or removes."""
    ends = sorted(filter(None, (old_end, end)))
    affected = {
        day
        for day in expand_days(changed_days, 0, lookback)
        if ends and day <= ends[-1]
    }
    if ends and ends[0] < ends[-1]:
        affected |= Period.of(ends[0] + timedelta(days=1), ends[-1]).days()
    return frozenset(affected)


class StoredMart(DatePartitionedTable):
    """A mart partitioned by `day` and, if `team_buckets` is above 1, by a hash of the team.

    An existing table keeps its partition layout.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        day: Column | str,
        grain: Grain,
        team_buckets: int = 1,
    ) -> None:
        super().__init__(spark, name, day, grain)
        version = self.version()
        if match := version and re.search(
            r"(day|month)_by_(\d+)$", version.layout.column or ""
        ):
            self.grain, team_buckets = match[1], int(match[2])
        self._buckets = range(team_buckets)
        self._bucket = (
            F.pmod(F.xxhash64(TEAM), team_buckets) if team_buckets > 1 else F.lit(0)
        )
        partition_value = F.concat_ws("_", self._first_day(), self._bucket)
        self._partition_by(f"{self.grain}_by_{team_buckets}", partition_value)

    def basis(self) -> Basis:
        """Return the stored build metadata, or an empty mapping if there is none."""
        return self.get_property(_BASIS) or {}

    def partitions_for(self, days: Iterable[date]) -> set[str]:
        """Return the partitions that cover `days`, across all team buckets."""
        starts = super().partitions_for(days)
        return {f"{start}_{bucket}" for start in starts for bucket in self._buckets}

    def read_scope(self, scope: Scope) -> DataFrame:
        """Read the rows in `scope`, pruning partitions that cannot contain them."""
        df = scope.of_teams(self.read_partitions(self._partitions_in(scope)))
        return df if scope.dates is None else df.filter(self.on_days(scope.dates))

    def rebuild(
        self, df: DataFrame, basis: Basis, days: Iterable[date] | None = None
    ) -> None:
        """Overwrite the mart with `df`. Passing the `days` it may cover can avoid a shuffle."""
        num_partitions = None if days is None else len(self.partitions_for(days))
        self.replace(df, {_BASIS: basis}, num_partitions)

    def correct(
        self,
        compute: Callable[[Scope], DataFrame],
        dates: frozenset[date],
        teams: DataFrame | None,
        basis: Basis,
    ) -> None:
        """Recompute the rows on `dates` and all rows of `teams`, and commit them with `basis`.

        `compute` must return at least the rows in the requested scope. Unaffected partitions are
        neither read nor written.
        """
        affected = set()
        recomputed = []
        team_scope = Scope(teams=teams)
        if dates:
            affected |= self._partitions_in(Scope(dates))
            date_rows = compute(Scope(dates)).filter(self.on_days(dates))
            recomputed.append(team_scope.of_teams(date_rows, "left_anti"))
        if teams is not None:
            affected |= self._partitions_in(team_scope)
            recomputed.append(compute(team_scope))
        if recomputed:
            existing = self.read_partitions(affected).filter(~self.on_days(dates))
            df = union_all(team_scope.of_teams(existing, "left_anti"), *recomputed)
            self.replace_partitions(df, affected, Change("correct"), {_BASIS: basis})
        elif basis != self.basis():
            self.set_property(_BASIS, basis)

    def _partitions_in(self, scope: Scope) -> set[str]:
        partitions = self.partitions()
        if scope.dates is not None:
            partitions &= self.partitions_for(scope.dates)
        if scope.teams is not None:
            buckets = scope.teams.select(self._bucket).distinct().collect()
            suffixes = tuple(f"_{bucket}" for (bucket,) in buckets)
            partitions = {
                partition for partition in partitions if partition.endswith(suffixes)
            }
        return partitions
