"""Atomically publish a table's current version to SQL readers.

Each table is exposed as a view over one of two external tables (slots), `<name>__a` and
`<name>__b`. The next version is staged in the inactive slot by adding and dropping only the
partitions that differ, then a single statement repoints the view. The view hides internal columns.

The partition column is hidden too, so tables partitioned by a timestamp also get the table function
`<name>_between(range_start, range_end)`, which prunes partitions to that inclusive range.
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import SparkSession

from shipmeter.functions.instants import SECONDS_PER_DAY
from shipmeter.sources.commit_log import Layout, Part, Version

RESERVED_PREFIX = "shipmeter_"

# The last partition column of every backing table. Identifies the write that produced each row.
WRITE_ID_COLUMN = f"{RESERVED_PREFIX}write"

_LAYOUT_COMMENT_PREFIX = "shipmeter layout "


class CatalogEntry:
    """Manages the views and backing tables for `name`, whose database is located at `root`."""

    def __init__(self, spark: SparkSession, name: str, root: str) -> None:
        self._spark = spark
        self._name = name
        self._root = root
        self._slots = f"{name}__b", f"{name}__a"
        self._dated_view = f"{name}__dated"

    def shown(self) -> str | None:
        """Return the published version's bookmark, or None if no shipmeter view has this name."""
        catalog = self._spark.catalog
        if (
            not catalog.tableExists(self._name)
            or catalog.getTable(self._name).tableType != "VIEW"
        ):
            return None
        ((view_ddl,),) = self._spark.sql(f"SHOW CREATE TABLE {self._name}").collect()
        match = re.search(r"/\* version (\S+) \*/", view_ddl)
        return match and match[1]

    def slot(self, version: Version) -> str:
        """Return the name of the version's backing table, which is reused two versions later."""
        return self._slots[version.number % 2]

    def prepare(self, version: Version) -> None:
        """Sync the backing table's partitions with `version`, regardless of its current state."""
        slot, layout = self.slot(version), version.layout
        existing_parts = set() if self._declare(slot, layout) else self._parts_in(slot)
        if drop_specs := [
            _partition_spec(layout, part)
            for part in sorted(existing_parts - version.parts)
        ]:
            self._spark.sql(f"ALTER TABLE {slot} DROP {', '.join(drop_specs)}")
        add_specs = [
            f"{_partition_spec(layout, part)} LOCATION {quoted(f'{self._root}/{layout.path(part)}')}"
            for part in sorted(version.parts - existing_parts)
        ]
        if add_specs:
            self._spark.sql(f"ALTER TABLE {slot} ADD {' '.join(add_specs)}")

    def show(self, version: Version, same_layout: bool = False) -> None:
        """Publish a prepared version by repointing the views. The main view is updated last."""
        slot, layout = self.slot(version), version.layout
        internal_cols = [
            name for name in layout.schema.names if name.startswith(RESERVED_PREFIX)
        ]
        projection = f"* EXCEPT ({', '.join([*internal_cols, WRITE_ID_COLUMN])})"
        if layout.instant:
            define_view(self._spark, self._dated_view, f"SELECT * FROM {slot}")
            if not same_layout:
                self._define_range_function(layout, projection)
        query = f"SELECT /* version {version.bookmark} */ {projection} FROM {slot}"
        define_view(self._spark, self._name, query)

    def remove(self) -> None:
        """Drop this entry's catalog objects. The tables are external, so no files are deleted."""
        self._spark.sql(f"DROP VIEW {self._name}")
        self._spark.sql(f"DROP FUNCTION IF EXISTS {self._name}_between")
        self._spark.sql(f"DROP VIEW IF EXISTS {self._dated_view}")
        for slot in filter(self._comment_of, self._slots):
            self._spark.sql(f"DROP TABLE {slot}")

    def _declare(self, slot: str, layout: Layout) -> bool:
        """Ensure the backing table exists with `layout`. Return True if it was (re)created."""
        digest = hashlib.sha256(
            f"{layout.schema.json()} {layout.column}".encode()
        ).hexdigest()
        comment = self._comment_of(slot)
        if comment == _LAYOUT_COMMENT_PREFIX + digest:
            return False
        if comment:
            self._spark.sql(f"DROP TABLE {slot}")
        placeholder_path = f"{self._root}/{self._name.rpartition('.')[2]}/_empty"
        self._spark.sql(
            f"CREATE TABLE {slot} ({layout.schema.toDDL()}, {WRITE_ID_COLUMN} string) USING parquet "
            f"PARTITIONED BY ({', '.join(filter(None, [layout.column, WRITE_ID_COLUMN]))}) "
            f"COMMENT {quoted(_LAYOUT_COMMENT_PREFIX + digest)} LOCATION {quoted(placeholder_path)}"
        )
        return True

    def _comment_of(self, slot: str) -> str | None:
        if not self._spark.catalog.tableExists(slot):
            return None
        comment = self._spark.catalog.getTable(slot).description or ""
        if not comment.startswith(_LAYOUT_COMMENT_PREFIX):
            raise ValueError(
                f"{slot} is not an external table of ours, and is left alone"
            )
        return comment

    def _parts_in(self, slot: str) -> set[Part]:
        partition_rows = self._spark.sql(f"SHOW PARTITIONS {slot}").collect()
        values = (
            ["", *re.findall("=([^/]*)", row.partition)] for row in partition_rows
        )
        return {
            part_from_partition_values(partition, write_id)
            for *_, partition, write_id in values
        }

    def _define_range_function(self, layout: Layout, projection: str) -> None:
        start_date, end_date = (
            f"date_from_unix_date(int(floor(unix_seconds({bound}) / {SECONDS_PER_DAY})))"
            for bound in ("range_start", "range_end")
        )
        if layout.column == f"{RESERVED_PREFIX}month":
            start_date = f"trunc({start_date}, 'month')"
        self._spark.sql(
            f"CREATE OR REPLACE FUNCTION {self._name}_between"
            "(range_start timestamp, range_end timestamp) RETURNS TABLE "
            f"RETURN SELECT {projection} FROM {self._dated_view} "
            f"WHERE {layout.column} BETWEEN {start_date} AND {end_date} "
            f"AND {layout.instant} BETWEEN range_start AND range_end"
        )


def define_view(spark: SparkSession, name: str, query: str) -> None:
    """Create a view or alter it in place, since `CREATE OR REPLACE` would briefly drop it."""
    command = "ALTER" if spark.catalog.tableExists(name) else "CREATE"
    spark.sql(f"{command} VIEW {name} AS {query}")


def quoted(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def get_write_id(part: Part) -> str:
    """Return the `WRITE_ID_COLUMN` value for the rows in `part`."""
    return part.folder.replace("/", ".")


def part_from_partition_values(partition: str, write_id: str) -> Part:
    """Build a `Part` from its partition column values."""
    return Part(partition, write_id.replace(".", "/"))


def _partition_spec(layout: Layout, part: Part) -> str:
    values = {layout.column: part.partition, WRITE_ID_COLUMN: get_write_id(part)}
    assignments = (
        f"{column} = {quoted(value)}" for column, value in values.items() if column
    )
    return f"PARTITION ({', '.join(assignments)})"
