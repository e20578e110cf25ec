"""As-of lookups of the next or previous event per key, without sorting a whole key in one task.

Rows are range-partitioned by key and time, which splits a hot key, or a burst within it, into
contiguous partitions of similar size. A window runs within each partition, and values from other
partitions come from a summary with one row per key and partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shipmeter.operators.joins import deterministic_salt
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint, shuffle_partitions


def with_next_event(
    df: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    strictly_later: bool = False,
) -> DataFrame:
    """Add the earliest event with the same keys at or after each row's time, as struct `output_col`.

    The struct holds the event's time followed by its other columns, which break ties in ascending
    order. It is null if no event follows. `time_col` must not contain nulls.
    """
    payload_cols = [
        column for column in events.columns if column not in (*keys, time_col)
    ]
    candidates = events.select(
        *keys, time_col, F.struct(time_col, *payload_cols).alias(output_col)
    )
    # At equal timestamps, events sort before the rows if `strictly_later`, and after them otherwise.
    combined = union_all(
        df.withColumn("_turn", F.lit(0)),
        candidates.withColumn("_turn", F.lit(-1 if strictly_later else 1)),
    )
    partitioned = _assign_range_partitions(combined, [*keys, time_col, "_turn"])

    following_partitions = _following_rows_window(keys, ["_piece"])
    boundary_events = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.min(output_col).alias(output_col))
        .withColumn(output_col, F.min(output_col).over(following_partitions))
        .dropna(subset=output_col)
    )
    following_rows = _following_rows_window([*keys, "_piece"], [time_col, "_turn"])
    return (
        _repartition_by_range_id(union_all(partitioned, boundary_events))
        .withColumn(output_col, F.min(output_col).over(following_rows))
        .filter(F.col("_turn") == 0)
        .select(*df.columns, output_col)
    )


def with_previous_timestamp(
    df: DataFrame, keys: Sequence[str], time_col: str, output_col: str
) -> DataFrame:
    """Return each key's timestamps with the previous timestamp as `output_col`, like `lag`."""
    partitioned = _assign_range_partitions(
        df.select(*keys, time_col), [*keys, time_col]
    )
    lagged = _repartition_by_range_id(partitioned).withColumn(
        output_col,
        F.lag(time_col).over(Window.partitionBy(*keys, "_piece").orderBy(time_col)),
    )
    first_rows = (
        partitioned.groupBy(*keys, "_piece")
        .agg(F.min(time_col).alias(time_col), F.max(time_col).alias("_last"))
        .withColumn(
            output_col, F.lag("_last").over(Window.partitionBy(*keys).orderBy("_piece"))
        )
    )
    return union_all(lagged.dropna(subset=output_col), first_rows).select(
        *keys, time_col, output_col
    )


def _assign_range_partitions(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add each row's range partition ID as `_piece`. The checkpoint pins the sampled boundaries."""
    partitioned = df.withColumn("_tie", deterministic_salt(df)).repartitionByRange(
        *order_cols, "_tie"
    )
    return checkpoint(
        partitioned.select(*df.columns, F.spark_partition_id().alias("_piece"))
    )


def _repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition directly by range ID, as a window's hash partitioning would cause collisions."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), "_piece")


def _following_rows_window(
    partition_cols: Sequence[str], order_cols: Sequence[str]
) -> WindowSpec:
    """Return a window over the rows after the current one, with nulls ordered last.

    The sort is reversed because Spark aggregates incrementally only from the partition's start.
    """
    reversed_window = Window.partitionBy(*partition_cols).orderBy(
        *map(F.desc_nulls_first, order_cols)
    )
    return reversed_window.rowsBetween(Window.unboundedPreceding, -1)
