"""Time travel and change data feed queries, for auditing and downstream replication.

Both need the data files of the earlier version, so history is limited by the retention period of
superseded directories.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter.operators.versions import union_all
from shipmeter.session import empty_dataframe
from shipmeter.sources.catalog import RESERVED_PREFIX
from shipmeter.sources.commit_log import Part, Version
from shipmeter.sources.tables import Table


def read_at_version(table: Table, version_number: int) -> DataFrame:
    """Read the table as of the given version."""
    version = table.version_at(version_number)
    return _read_parts(table, version, version.parts)


def changed_rows(
    table: Table, from_version: int, to_version: int | None = None
) -> DataFrame:
    """Return the rows that changed between two versions, with the net count change in `copies`.

    A negative value means copies were removed. Only parts that differ between the versions are
    read. Rows rewritten unchanged, by compaction or alongside a reloaded range, cancel out.
    """
    before = table.version_at(from_version)
    after = table.version_at(to_version)
    removed_df = _read_parts(table, before, before.parts - after.parts)
    added_df = _read_parts(table, after, after.parts - before.parts)
    deltas_df = union_all(
        added_df.select(F.struct("*").alias("row"), F.lit(1).alias("copies")),
        removed_df.select(F.struct("*").alias("row"), F.lit(-1).alias("copies")),
    )
    net_changes_df = deltas_df.groupBy("row").agg(F.sum("copies").alias("copies"))
    return net_changes_df.filter(F.col("copies") != 0).select("row.*", "copies")


def changed_pull_requests(
    table: Table, from_version: int, to_version: int | None = None
) -> DataFrame:
    """Return `rows_removed` and `rows_added` for each `id` that changed between two versions.

    `change` is `added` for inserts only, `removed` for deletes only, and `edited` otherwise.
    """
    removed, added = (
        F.sum(F.greatest(sign * F.col("copies"), F.lit(0))) for sign in (-1, 1)
    )
    change_type = (
        F.when(removed == 0, "added").when(added == 0, "removed").otherwise("edited")
    )
    changes_by_id = changed_rows(table, from_version, to_version).groupBy("id")
    return changes_by_id.agg(
        change_type.alias("change"),
        removed.alias("rows_removed"),
        added.alias("rows_added"),
    )


def _read_parts(table: Table, version: Version, parts: Iterable[Part]) -> DataFrame:
    layout = version.layout
    schema = StructType(
        [f for f in layout.schema if not f.name.startswith(RESERVED_PREFIX)]
    )
    if not (paths := sorted(f"{table.root}/{layout.path(part)}" for part in parts)):
        return empty_dataframe(table.spark, schema)
    df = table.spark.read.schema(schema).parquet(*paths)
    if layout.column not in schema.names:
        return df
    partition_value = F.regexp_extract(
        "_metadata.file_path", f"/{layout.column}=([^/]+)/[^/]+$", 1
    )
    return df.withColumn(
        layout.column, partition_value.cast(schema[layout.column].dataType)
    )
