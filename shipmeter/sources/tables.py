"""Parquet tables in the session catalog, with atomic writes.

Each write goes to a new folder. The `commit_log` then records which folders make up the table, and
the `catalog` switches readers to them atomically. A job can therefore read the table it overwrites,
and a failed job leaves either the old or the new data and is safe to rerun. The catalog is synced
with the log the next time the table is opened, even if the table was never registered in it.

Files are never deleted: `Table.retired_folders` lists unreferenced folders for retention cleanup.
Each table supports only one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import cached_property
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter.errors import ConflictError, SchemaError
from shipmeter.operators.joins import SparseLookup
from shipmeter.operators.versions import union_all
from shipmeter.session import list_folders, qualified_path, splits_of_at_most
from shipmeter.sources.catalog import (
    RESERVED_PREFIX,
    WRITE_ID_COLUMN,
    CatalogEntry,
    part_from_partition_values,
    quoted,
    get_write_id,
)
from shipmeter.sources.commit_log import Change, CommitLog, Layout, Part, Version
from shipmeter.sources.evolution import make_nullable, widen

Reducer = Callable[[DataFrame], DataFrame]
Properties = Mapping[str, Any]

# A partition is compacted once appends have split it into more than this many parts.
MAX_PARTS = 32

# Writes to at most this many partitions skip the shuffle; each task writes one file per partition.
SMALL_PARTITION_COUNT = 64

# Those tasks sort rows by partition. Cap the Parquet split size so the sort fits in memory.
_SORTED_SPLIT_BYTES = 32 << 20


def internal_column_name(name: str) -> str:
    """Return the stored name of an internal column, which is hidden from readers of the table."""
    return f"{RESERVED_PREFIX}{name}"


def reject_reserved_names(schema: StructType) -> None:
    """Raise if an input field uses the internal column prefix, which would hide it from readers."""
    for name in schema.names:
        if name.lower().startswith(RESERVED_PREFIX):
            raise SchemaError(
                f"{name} cannot be loaded: {RESERVED_PREFIX}* is reserved"
            )


class Table:
    """A table named `table` or `database.table`, stored under its database's location."""

    column: str | None = None

    def __init__(self, spark: SparkSession, name: str) -> None:
        if not re.fullmatch(r"(\w+\.)?\w+", name, re.ASCII):
            raise ValueError(f"not a table name: {name!r}")
        database, _, self.short_name = name.lower().rpartition(".")
        self.spark = spark
        self.database = database or spark.catalog.currentDatabase()
        self.name = f"{self.database}.{self.short_name}"
        self._in_catalog: Version | None = None

    @cached_property
    def root(self) -> str:
        """The location of the table's database."""
        return unquote(
            self.spark.catalog.getDatabase(self.database).locationUri
        ).rstrip("/")

    def version(self) -> Version | None:
        """Return the current version, or None if the table is missing or not a shipmeter table."""
        if not self._in_catalog and not self.spark.catalog.databaseExists(
            self.database
        ):
            return None
        latest = self._log.latest()
        if latest is not self._in_catalog:
            self._catch_up(latest)
        return latest if latest and latest.layout else None

    def history(self) -> Iterator[Version]:
        """Yield the versions since the table was created, newest first."""
        current = version = self.version()
        while version and version.life == current.life:
            yield version
            version = self._log.read(version.number - 1) if version.number > 1 else None

    def version_at(self, number: int | None) -> Version:
        """Return version `number` from the table's `history`, or the current version if None."""
        current = self._current()
        if number in (None, current.number):
            return current
        if (
            0 < number < current.number
            and (version := self._log.read(number)).life == current.life
        ):
            return version
        raise ValueError(f"{self.name} has no version {number}")

    def version_of(self, change_id: str) -> Version | None:
        """Return the version that committed `change_id`, if any."""
        return self._log.version_of(change_id) if self.version() else None

    def exists(self) -> bool:
        """Return whether the table exists."""
        return bool(self.version()) or self.spark.catalog.tableExists(self.name)

    def read(self) -> DataFrame:
        """Read all rows, excluding internal columns."""
        self.version()
        return self.spark.table(self.name)

    def read_stored(self) -> DataFrame:
        """Read all rows, including any internal columns supplied by the writer."""
        return self._slot_rows()

    def replace(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        spread: int | None = None,
    ) -> None:
        """Overwrite the table's data and properties, creating the table if needed.

        `spread` is the number of partitions `df` may span, if known. A small value skips the
        shuffle. It affects only the write cost and file count, never the data.
        """
        base = self._writable()
        updates = {
            **dict.fromkeys(base.properties if base else ()),
            **(properties or {}),
        }
        self.commit(
            base, Change("replace"), self._layout(df), self._write(df, spread), updates
        )

    def append(
        self,
        df: DataFrame,
        change_id: str | None = None,
        properties: Properties | None = None,
    ) -> None:
        """Append rows, adding any new fields to the schema without rewriting existing files.

        This is a no-op if `change_id` has already been committed. An empty batch adds no data, but
        its `change_id` is still recorded.
        """
        should_skip = df.isEmpty() if change_id is None else self.version_of(change_id)
        if not should_skip:
            self._rewrite(df, lambda _: (), Change("append", change_id), properties)
            self.compact()

    def compact(self, max_parts: int = MAX_PARTS) -> None:
        """Compact each partition that has more than `max_parts` parts. The data is unchanged."""
        counts = Counter(part.partition for part in self._current().parts)
        if fragmented := {
            partition for partition, count in counts.items() if count > max_parts
        }:
            df = self._rows_to_compact(fragmented)
            self._rewrite(df, lambda _: fragmented, Change("compact", days=[]))

    def drop(self) -> None:
        """Drop the table if it exists, without deleting its files."""
        if base := self._writable():
            self._log.append(Version(base.life, base.number + 1, Change("drop"), None))
            self.version()

    def get_property(self, key: str) -> Any:
        """Return a table property, or None if it is not set."""
        version = self.version()
        return version.properties.get(key) if version else None

    def set_property(self, key: str, value: Any) -> None:
        """Set a table property. It is cleared when the whole table is overwritten."""
        base = self._current()
        self.commit(base, Change("note"), base.layout, base.parts, {key: value})

    def commit(
        self,
        base: Version | None,
        change: Change,
        layout: Layout,
        parts: Iterable[Part],
        properties: Properties | None = None,
    ) -> None:
        """Commit `parts` as a new version if `base` is current. A None value unsets a property."""
        if self._writable() is not base:
            raise ConflictError(f"another job has written to {self.name} meanwhile")
        merged_properties = {**(base.properties if base else {}), **(properties or {})}
        version = Version(
            base.life if base else unique_folder_name(),
            self._next_number(),
            change,
            layout,
            frozenset(parts),
            {
                key: value
                for key, value in merged_properties.items()
                if value is not None
            },
        )
        self._entry.prepare(version)
        self._log.append(version)
        self._entry.show(version, same_layout=bool(base) and base.layout == layout)
        self._in_catalog = version

    def new_folder(self) -> str:
        """Return an unused folder path for this table, relative to `root`."""
        return f"{self.short_name}/{unique_folder_name()}"

    def retired_folders(self) -> list[str]:
        """List this table's folders that no table references. Unsafe during any database write."""
        if not self.version():
            raise ValueError(
                f"{self.name} is not a table of ours, so its folders may be in use"
            )
        in_use, unreferenced = set(), []
        for table in list_folders(self.spark, self.root):
            if version := CommitLog(self.spark, f"{self.root}/{table}").latest():
                in_use |= version.paths_in_use()
        for folder in self._folders_within(self.short_name) - in_use:
            partitions = self._folders_within(folder)
            unreferenced += partitions - in_use if partitions & in_use else [folder]
        return [f"{self.root}/{folder}" for folder in sorted(unreferenced)]

    @cached_property
    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.root}/{self.short_name}")

    @cached_property
    def _entry(self) -> CatalogEntry:
        return CatalogEntry(self.spark, self.name, self.root)

    def _catch_up(self, latest: Version) -> None:
        catalog_bookmark = self._entry.shown()
        if not latest.layout:
            if catalog_bookmark:
                self._entry.remove()
        elif catalog_bookmark != latest.bookmark:
            if not catalog_bookmark:
                self._refuse_foreign_table()
            self._entry.prepare(latest)
            self._entry.show(latest)
        self._in_catalog = latest

    def _next_number(self) -> int:
        return self._in_catalog.number + 1 if self._in_catalog else 1

    def _writable(self) -> Version | None:
        if not (version := self.version()):
            self._refuse_foreign_table()
        return version

    def _refuse_foreign_table(self) -> None:
        if self.spark.catalog.tableExists(self.name):
            raise ValueError(
                f"{self.name} is not an external table of ours, and is left alone"
            )

    def _current(self) -> Version:
        if not (version := self._writable()):
            raise ValueError(f"there is no table {self.name}")
        return version

    def _slot_rows(self) -> DataFrame:
        return self._slot().drop(WRITE_ID_COLUMN)

    def _slot(self) -> DataFrame:
        return self.spark.table(self._entry.slot(self._current()))

    def _rewrite(
        self,
        df: DataFrame,
        get_removed: Callable[[set[str]], Iterable[str | Part]],
        change: Change,
        properties: Properties | None = None,
        spread: int | None = None,
    ) -> None:
        """Add `df` and drop the old partitions or parts in `get_removed(written_partitions)`."""
        if base := self._writable():
            if base.layout.column != self.column:
                raise ValueError(f"{self.name} is partitioned by {base.layout.column}")
            df = self._conformed(df)
        written = self._write(df, spread)
        removed = set(get_removed({part.partition for part in written}))
        retained = {
            p
            for p in (base.parts - removed if base else ())
            if p.partition not in removed
        }
        self.commit(base, change, self._layout(df), retained | written, properties)

    def _conformed(self, df: DataFrame) -> DataFrame:
        """Align `df` to the table schema, with new fields last. Raise if a type has changed."""
        return df.to(widen(self.read_stored().schema, df.schema))

    def _rows_to_compact(self, partitions: set[str]) -> DataFrame:
        return self.read_stored().hint("rebalance")

    def _layout(self, df: DataFrame) -> Layout:
        return Layout(make_nullable(df.schema))

    def _write(self, df: DataFrame, spread: int | None = None) -> set[Part]:
        folder = self.new_folder()
        df.write.parquet(f"{self.root}/{folder}")
        return {Part("", folder)}

    def _folders_within(self, folder: str) -> set[str]:
        names = list_folders(self.spark, f"{self.root}/{folder}")
        return {f"{folder}/{name}" for name in names if not name.startswith("_")}


class PartitionedTable(Table):
    """A partitioned table whose writes touch only the affected partitions.

    If `value` is given, the partition `column` is an internal column computed from it on write.
    Otherwise it is a regular column. Partition values must be dates, numbers or simple strings.
    """

    # The timestamp column, if any, whose UTC day or month determines the partition.
    _instant: str | None = None

    def __init__(
        self, spark: SparkSession, name: str, column: str, value: Column | None = None
    ) -> None:
        super().__init__(spark, name)
        self._partition_by(column, value)

    def read_stored(self) -> DataFrame:
        """Read all rows, including any internal columns supplied by the writer."""
        return self._slot_rows().drop(*self._computed)

    def read_partitions(self, partitions: Iterable[str]) -> DataFrame:
        """Read the stored rows of the given partitions, pruning all others."""
        predicate = F.col(self.column).isin(sorted(partitions))
        return self._slot_rows().filter(predicate).drop(*self._computed)

    def read_parts(self, parts: Collection[Part]) -> DataFrame:
        """Read the stored rows of the given parts, pruning all others."""
        df = self._slot().filter(
            F.col(self.column).isin(sorted({p.partition for p in parts}))
        )
        part_keys = sorted(f"{part.partition} {get_write_id(part)}" for part in parts)
        predicate = F.concat_ws(" ", self.column, WRITE_ID_COLUMN).isin(part_keys)
        return df.filter(predicate).drop(WRITE_ID_COLUMN, *self._computed)

    def parts_with(self, keys: DataFrame, partitions: Collection[str]) -> set[Part]:
        """Find the parts of `partitions` that contain any of `keys`, scanning only key columns."""
        if not partitions:
            return set()
        df = self._slot().filter(F.col(self.column).isin(sorted(partitions)))
        matched_df = SparseLookup(keys, keys.columns).join(
            df[[*keys.columns, self.column, WRITE_ID_COLUMN]]
        )
        parts_df = matched_df.select(
            F.col(self.column).cast("string"), WRITE_ID_COLUMN
        ).distinct()
        return {part_from_partition_values(*row) for row in parts_df.collect()}

    def partitions(self) -> set[str]:
        """Return the table's partition values."""
        return {part.partition for part in self._current().parts}

    def partitions_of(self, df: DataFrame) -> set[str]:
        """Return the distinct partition values of the rows in `df`."""
        return {
            row[0] for row in df.select(self._value.cast("string")).distinct().collect()
        }

    def replace_partitions(
        self,
        df: DataFrame,
        to_clear: Iterable[str] = (),
        change: Change = Change("replace partitions"),
        properties: Properties | None = None,
        spread: int | None = None,
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any others listed in `to_clear`.

        See `replace` for `spread`.
        """
        self._rewrite(
            df, lambda written: written.union(to_clear), change, properties, spread
        )

    def combine(self, batch_df: DataFrame, reducer: Reducer) -> set[str]:
        """Merge a batch into its partitions using `reducer`, and return the affected partitions."""
        affected_partitions = self.partitions_of(batch_df)
        if self.exists():
            batch_df = union_all(self.read_partitions(affected_partitions), batch_df)
        self.replace_partitions(reducer(batch_df), affected_partitions)
        return affected_partitions

    def _partition_by(self, column: str, value: Column | None) -> None:
        self.column = column if value is None else internal_column_name(column)
        self._value = F.col(column) if value is None else value
        self._computed = [] if value is None else [self.column]

    def _rows_to_compact(self, partitions: set[str]) -> DataFrame:
        return self.read_partitions(partitions)

    def _layout(self, df: DataFrame) -> Layout:
        schema = make_nullable(df.withColumn(self.column, self._value).schema)
        ordered_fields = sorted(schema, key=lambda field: field.name == self.column)
        return Layout(StructType(ordered_fields), self.column, self._instant)

    def _write(self, df: DataFrame, spread: int | None = None) -> set[Part]:
        """Write `df`, rebalancing to get well-sized files and split large partitions across tasks.

        The shuffle is at least twice the size of the output, so writes to few partitions skip it.
        The resulting files are smaller and compress less well, which a stronger codec offsets.
        """
        output_df = df.withColumn(self.column, self._value)
        if spread is None or spread > SMALL_PARTITION_COUNT:
            return self._store(output_df.hint("rebalance", self.column))
        with splits_of_at_most(self.spark, _SORTED_SPLIT_BYTES):
            return self._store(output_df, compression="zstd")

    def _store(self, df: DataFrame, **options: str) -> set[Part]:
        folder = self.new_folder()
        df.write.options(**options).partitionBy(self.column).parquet(
            f"{self.root}/{folder}"
        )
        return {
            Part(path.rpartition("=")[2], folder)
            for path in self._folders_within(folder)
        }


def create_database(
    spark: SparkSession, name: str, location: str | None = None
) -> None:
    """Create a database if it does not exist, by default in the session's warehouse directory."""
    location_clause = (
        f"LOCATION {quoted(qualified_path(spark, location))}" if location else ""
    )
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS IDENTIFIER({quoted(name)}) {location_clause}"
    )


def open_database(
    spark: SparkSession, name: str, location: str | None = None
) -> list[str]:
    """Register the tables under a database's location in the catalog, and return their names.

    A session without a metastore needs this to see tables written by earlier sessions.
    """
    create_database(spark, name, location)
    folders = list_folders(spark, unquote(spark.catalog.getDatabase(name).locationUri))
    tables = (
        Table(spark, f"{name}.{f}")
        for f in folders
        if re.fullmatch(r"\w+", f, re.ASCII)
    )
    return [table.short_name for table in tables if table.version()]


def unique_folder_name() -> str:
    """Generate a unique folder name that sorts by creation time."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
