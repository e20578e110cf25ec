"""Tables partitioned by merge date, so that a reload rewrites only the affected partitions."""

from __future__ import annotations

import calendar
from collections.abc import Collection, Iterable, Sequence
from datetime import date
from itertools import islice, pairwise
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.errors import ConflictError
from shipmeter.functions import pull_request as pr
from shipmeter.operators.joins import fits_broadcast, lookup_join
from shipmeter.operators.versions import latest_per_key, union_all
from shipmeter.periods import Period, expand_days
from shipmeter.schemas import PULL_REQUESTS
from shipmeter.session import checkpoint, empty_dataframe
from shipmeter.sources.catalog import RESERVED_PREFIX
from shipmeter.sources.commit_log import Change, Layout, Version
from shipmeter.sources.evolution import require_fields, widen
from shipmeter.sources.key_index import FILE_ROWS, KEY_HASH, KeyIndex, key_hash
from shipmeter.sources.tables import PartitionedTable, Properties, internal_column_name

Grain = Literal["day", "month"]

# Partition value for rows with a null date.
NULL_PARTITION_DATE = date(1970, 1, 1)

_GRAINS: dict[str, Grain] = {
    internal_column_name(grain): grain for grain in get_args(Grain)
}

# Table property keys for the id index, the folders already clustered by repository, and the
# rollback metadata of the last promotion.
_ID_INDEX = "shipmeter.id_index"
_CLUSTERED = "shipmeter.clustered"
_PROMOTION = "shipmeter.promotion"


class DatePartitionedTable(PartitionedTable):
    """A table partitioned by day, or by month where daily partitions would create small files.

    `grain` applies only to a new table; an existing table keeps its stored grain.
    """

    def __init__(
        self, spark: SparkSession, name: str, day: Column | str, grain: Grain = "day"
    ) -> None:
        super().__init__(spark, name, grain)
        version = self.version()
        self.grain = _GRAINS.get(version.layout.column, grain) if version else grain
        self.day = F.col(day) if isinstance(day, str) else day
        self._partition_by(self.grain, self._first_day())

    def partitions_for(self, days: Iterable[date]) -> set[str]:
        """Return the partition values that cover `days`."""
        return {str(day if self.grain == "day" else day.replace(day=1)) for day in days}

    def read_around(self, days: Iterable[date]) -> DataFrame:
        """Read the full partitions that cover `days`, including any other days they contain."""
        return self.read_partitions(self.partitions_for(days))

    def on_days(self, days: Iterable[date]) -> Column:
        """Return a predicate that matches rows dated on one of `days` and is never null."""
        return F.coalesce(self.day, F.lit(NULL_PARTITION_DATE)).isin(sorted(days))

    def days_covered(self) -> set[date] | None:
        """Return all days the partitions cover, using only the commit log; None if unknown."""
        return (
            set().union(*map(self._days_in, self.partitions()))
            if self._is_dated()
            else None
        )

    def last_day(self, condition: Column | None = None) -> date | None:
        """Return the latest day matching `condition`, scanning older partitions only if needed."""
        remaining = sorted(set(map(_partition_start_date, self.partitions())))
        batch_size = 1
        while remaining:
            df = self.read_around(remaining[-batch_size:])
            remaining = remaining[:-batch_size]
            df = df if condition is None else df.filter(condition)
            if max_day := df.agg(F.max(self.day)).first()[0]:
                return max_day
            batch_size *= 2
        return None

    def days_changed_since(self, bookmark: str | None) -> set[date] | None:
        """Return the days that may have changed since `bookmark`, per the log; None if unknown."""
        current, days = self.version(), set()
        if not (self._is_dated() and bookmark and bookmark.startswith(current.life)):
            return None
        if current.bookmark == bookmark:
            return days
        for later, earlier in pairwise(self.history()):
            if earlier.layout.column != self.column:
                return None
            if later.change.days is None:
                days.update(
                    *map(self._days_in, later.partitions_changed_since(earlier))
                )
            else:
                days.update(map(date.fromisoformat, later.change.days))
            if earlier.bookmark == bookmark:
                return days
        return None

    def _is_dated(self) -> bool:
        """Return whether the table exists with this partitioning; external ones may have none."""
        version = self.version()
        return bool(version) and version.layout.column == self.column

    def _first_day(self) -> Column:
        start = self.day if self.grain == "day" else F.trunc(self.day, "month")
        return F.coalesce(start, F.lit(NULL_PARTITION_DATE))

    def _days_in(self, partition: str) -> set[date]:
        start = _partition_start_date(partition)
        num_days = (
            1
            if self.grain == "day"
            else calendar.monthrange(start.year, start.month)[1]
        )
        return expand_days([start], 0, num_days - 1)


class FactTable(DatePartitionedTable):
    """A table of merged pull requests.

    A write that is given a `change_id` does nothing if the table has seen that id before.
    """

    _instant = "mergedAt"

    def __init__(self, spark: SparkSession, name: str, grain: Grain = "day") -> None:
        super().__init__(spark, name, pr.merge_day(), grain)

    def staging(self) -> FactTable:
        """Return the staging table that holds a rebuild of this table pending validation."""
        return FactTable(self.spark, f"{self.name}_reindex", self.grain)

    def between(self, period: Period | None) -> DataFrame:
        """Read the public columns for `period` (all time if None), with partition pruning.

        The SQL equivalent is the table function `<name>_between(first, last)`.
        """
        if period is None:
            return self.read()
        if not self._is_dated():
            return self.read().filter(period.contains("mergedAt"))
        bounds = self.partitions_for([period.start.date(), period.end.date()])
        df = self._slot_rows().filter(
            F.col(self.column).between(min(bounds), max(bounds))
        )
        return _drop_internal_columns(df.filter(period.contains("mergedAt")))

    def merged_on(self, days: Collection[date]) -> DataFrame:
        """Read the public columns of the rows merged on `days`, with partition pruning."""
        return _drop_internal_columns(self.read_around(days).filter(self.on_days(days)))

    def delete_range(self, period: Period, change_id: str | None = None) -> None:
        """Delete rows merged in `period`. A missing table is created only to record `change_id`."""
        if self.exists() or change_id is not None:
            empty_df = empty_dataframe(self.spark, PULL_REQUESTS)
            self._swap_range(
                empty_df, period, _build_change("delete range", period, change_id)
            )

    def replace_range(
        self, batch: DataFrame, period: Period, change_id: str | None = None
    ) -> None:
        """Overwrite the rows merged in `period` with those in `batch`, even where it has none."""
        require_fields(batch.schema, PULL_REQUESTS)
        self._swap_range(
            batch, period, _build_change("replace range", period, change_id)
        )

    def replace_days(
        self,
        batch: DataFrame,
        days: Collection[date],
        properties: Properties | None = None,
    ) -> None:
        """Overwrite the given UTC days from `batch` and set `properties` in the same commit."""
        require_fields(batch.schema, PULL_REQUESTS)
        df = batch.filter(self.on_days(days))
        if self.exists():
            retained_df = self.read_around(days).filter(~self.on_days(days))
            df = union_all(retained_df, self._conformed(df))
        change = Change("replace days", days=sorted(map(str, days)))
        self.replace_partitions(df, self.partitions_for(days), change, properties)

    def merge_by_id(self, batch: DataFrame) -> DataFrame:
        """Upsert the latest merged row per id in `batch`, replacing all existing rows for that id.

        Returns the upserted `id` and `mergedAt` with an `action` of `inserted` or `updated`. An id
        may move between partitions, so all ids are scanned once to determine both the actions and
        the partitions to rewrite.
        """
        require_fields(batch.schema, PULL_REQUESTS)
        latest = checkpoint(latest_per_key(batch, ["id"], ["mergedAt"]))
        if not self.exists():
            self.replace(latest.limit(0))
        ids = latest.select("id")
        id_partitions = self.read().select("id", self._partition())
        # Both sides of the shuffle join are deduplicated, so skewed ids need no salting.
        if fits_broadcast(ids):
            matched = id_partitions.join(F.broadcast(ids), "id", "left_semi")
        else:
            matched = id_partitions.distinct().join(ids.hint("merge"), "id")
        matched = checkpoint(matched.distinct())

        affected = self.partitions_of(latest) | _partitions_in(matched)
        retained_df = lookup_join(
            self.read_partitions(affected), ids, ["id"], "left_anti"
        )
        self.replace_partitions(
            union_all(retained_df, self._conformed(latest)), affected, Change("merge")
        )
        updated_ids = matched.select("id", F.lit("updated").alias("action")).distinct()
        actions = latest.select("id", "mergedAt").join(updated_ids, "id", "left")
        return actions.fillna("inserted", "action")

    def upsert_latest(
        self, batch: DataFrame, order_by: Sequence[str], file_rows: int = FILE_ROWS
    ) -> None:
        """Upsert a checkpointed `batch`, keeping the latest old or new row per id by `order_by`.

        The id index (`file_rows` rows per file) gives the candidate partitions, and a scan of their
        ids finds the matching parts. Only those parts are rewritten, so updating a streamed row
        does not rewrite its whole day. The index is updated in the same commit as the data. A stale
        index entry only causes an unnecessary id scan.
        """
        if not (base := self._writable()):
            self.replace(latest_per_key(batch, ["id"], order_by))
            return
        index = self._index_of(base, file_rows)
        batch_ids = checkpoint(
            batch.select("id", F.lit(True).alias("_contested")).distinct()
        )
        candidate_partitions = _partitions_in(
            index.find(batch_ids.select(key_hash("id")))
        )
        index.add(batch.select(key_hash("id"), self._partition()))

        parts = self.parts_with(batch_ids.select("id"), candidate_partitions)
        stored = lookup_join(self.read_parts(parts), batch_ids, ["id"], "left")
        row_versions = union_all(stored.filter("_contested"), self._conformed(batch))
        df = union_all(
            stored.filter("_contested IS NULL"),
            latest_per_key(row_versions, ["id"], order_by),
        )
        properties = {_ID_INDEX: {**index.note(), "version": base.number + 1}}
        self._rewrite(
            df.drop("_contested"), lambda _: parts, Change("upsert"), properties
        )
        self.compact()

    def cluster(self, period: Period | None = None) -> set[str]:
        """Cluster the partitions of `period` (all if None) by repository; return those rewritten.

        Each file then covers a narrow range of repositories, so a selective filter skips most of
        the table. Large repositories are split by id. The data is unchanged, so the marts need no
        refresh. Partitions with no writes since they were last clustered are skipped.
        """
        base, clustered = self._current(), set(self.get_property(_CLUSTERED) or ())
        pending = {
            part.partition for part in base.parts if part.folder not in clustered
        }
        if period:
            pending &= self.partitions_for(period.days())
        if pending:
            order_by = self.column, "repository.nameWithOwner", "id"
            df = self._slot_rows().filter(F.col(self.column).isin(sorted(pending)))
            written = self._store(
                df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
            )
            retained = {part for part in base.parts if part.partition not in pending}
            clustered = {p.folder for p in written} | (
                clustered & {p.folder for p in retained}
            )
            properties = {_CLUSTERED: sorted(clustered)}
            self.commit(
                base,
                Change("cluster", days=[]),
                base.layout,
                retained | written,
                properties,
            )
        return pending

    def promote(self, period: Period | None = None, forced: bool = False) -> None:
        """Replace this table's rows in `period` (all time if None) with the staged rows.

        Staged files are shared rather than copied, so only the boundary partitions are written.
        Replaced files are retained for `undo_promotion`. Repeating a promotion immediately is a
        no-op, so a retry preserves the rollback state; a `forced` promotion after an unforced one
        does not count as a repeat.
        """
        base, staging = self._writable(), self.staging()
        staged = staging.version()
        promotion_id = staged and f"{staged.bookmark} {period} {forced=}"
        last = self.get_property(_PROMOTION)
        if (
            staged
            and last
            and (last["version"], last["of"]) == (base.number, promotion_id)
        ):
            return

        same_partitioning = staging._is_dated() and staging.grain == self.grain
        shared = staging.partitions() if same_partitioning else set()
        if period:
            shared &= self.partitions_for(period.days()) - self._edges(period)
        df, retained = staging.between(period), set()
        if shared:
            df = staging.read_partitions(self._edges(period) if period else ())
        if period:
            df = self._with_neighbours(df, period)
            replaced = self.partitions_for(period.days())
            retained = (
                {part for part in base.parts if part.partition not in replaced}
                if base
                else retained
            )
        require_fields(df.schema, PULL_REQUESTS)
        linked = (
            {part for part in staged.parts if part.partition in shared}
            if shared
            else set()
        )
        folders = sorted(map(base.layout.path, base.parts - retained)) if base else []
        metadata = {
            "version": self._next_number(),
            "of": promotion_id,
            "folders": folders,
        }
        parts = retained | linked | self._write(df)
        change = _build_change("promote", period) if period else Change("promote")
        self.commit(base, change, self._layout(df), parts, {_PROMOTION: metadata})

    def undo_promotion(self) -> bool:
        """Roll back the last promotion. Return False if there is none to roll back.

        Later changes to other partitions are preserved. A later change to a promoted partition
        would be lost, so it raises `ConflictError`. Clustering does not count as a change.
        """
        if not (metadata := self.get_property(_PROMOTION)):
            return False
        current = self._current()
        after = self.version_at(metadata["version"])
        before = self._log.read(after.number - 1) if after.number > 1 else None
        if not (before and before.layout):
            before = Version(after.life, 0, after.change, after.layout)
        promoted = after.partitions_changed_since(before)
        conflicts = modified = current.partitions_changed_since(
            after
        ) & self._edited_since(after)
        if before.layout.column == self.column:
            conflicts = modified & promoted
        if conflicts:
            raise ConflictError(
                f"{self.name} was changed again in {', '.join(sorted(conflicts))}"
            )
        layout = before.layout
        if modified:
            merged_schema = widen(before.layout.schema, current.layout.schema)
            layout = Layout(merged_schema, self.column, self._instant)
        parts = {part for part in current.parts if part.partition not in promoted}
        parts |= {part for part in before.parts if part.partition in promoted}
        change = Change("undo promotion", days=after.change.days)
        self.commit(current, change, layout, parts, {_PROMOTION: None})
        return True

    def _edited_since(self, version: Version) -> set[str]:
        """Return the partitions whose data may have been modified after `version`."""
        pairs = islice(
            pairwise(self.history()), self._current().number - version.number
        )
        diffs = (
            new.partitions_changed_since(old)
            for new, old in pairs
            if new.change.days != []
        )
        return set().union(*diffs)

    def _index_of(self, version: Version, file_rows: int) -> KeyIndex:
        """Load the id index and backfill any partitions written since it was last updated."""
        metadata = version.properties.get(_ID_INDEX)
        index = KeyIndex(
            self, metadata, f"{KEY_HASH} long, partition string", file_rows
        )
        indexed = self.version_at(metadata["version"]).parts if metadata else set()
        if unindexed := {part.partition for part in version.parts - indexed}:
            index.add(
                self.read_partitions(unindexed).select(
                    key_hash("id"), self._partition()
                )
            )
        return index

    def _partition(self) -> Column:
        return self._value.cast("string").alias("partition")

    def _swap_range(self, batch: DataFrame, period: Period, change: Change) -> None:
        if change.id is None or not self.version_of(change.id):
            df = self._with_neighbours(batch, period)
            self.replace_partitions(df, self.partitions_for(period.days()), change)

    def _edges(self, period: Period) -> set[str]:
        return self.partitions_for([period.start.date(), period.end.date()])

    def _with_neighbours(self, batch: DataFrame, period: Period) -> DataFrame:
        """Union the batch rows in `period` with the boundary partitions' rows outside it."""
        df = batch.filter(period.contains("mergedAt"))
        if not self.exists():
            return df
        boundary_df = self.read_partitions(self._edges(period))
        retained_df = boundary_df.filter(~period.contains("mergedAt").eqNullSafe(True))
        return union_all(retained_df, self._conformed(df))


def _partition_start_date(partition: str) -> date:
    return date.fromisoformat(partition.partition("_")[0])


def _drop_internal_columns(df: DataFrame) -> DataFrame:
    return df.drop(*(name for name in df.columns if name.startswith(RESERVED_PREFIX)))


def _build_change(
    operation: str, period: Period, change_id: str | None = None
) -> Change:
    return Change(operation, change_id, sorted(map(str, period.days())))


def _partitions_in(df: DataFrame) -> set[str]:
    return {row.partition for row in df.select("partition").distinct().collect()}
