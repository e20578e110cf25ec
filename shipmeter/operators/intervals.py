"""Merge overlapping time intervals without sorting a whole key in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions.instants import MICROS_PER_SECOND, SECONDS_PER_HOUR
from shipmeter.session import checkpoint


def merge_intervals(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge each key's overlapping or touching intervals into maximal contiguous intervals.

    `start` and `end` are in microseconds, and keys must not be null. Intervals are first merged
    within buckets by start hour. In each bucket, only the last interval can extend into later
    hours, and only those overlapped by an earlier bucket can merge with it. These reduce to at most
    two boundary rows per hour, which are merged in a second pass.
    """
    bucket_keys = [*keys, "_hour"]
    deduplicated = intervals.groupBy(*keys, "start").agg(F.max("end").alias("end"))
    start_hour = F.floor(F.col("start") / (MICROS_PER_SECOND * SECONDS_PER_HOUR))
    islands = checkpoint(
        _merge_overlapping(deduplicated.withColumn("_hour", start_hour), bucket_keys)
    )

    prior_hours = (
        Window.partitionBy(*keys)
        .orderBy("_hour")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    max_ends = islands.groupBy(*bucket_keys).agg(F.max("end").alias("_reach"))
    max_ends = max_ends.withColumn("_reached", F.max("_reach").over(prior_hours))
    overlaps_prior = (F.col("start") <= F.col("_reached")).eqNullSafe(True)
    is_boundary = overlaps_prior | (F.col("end") == F.col("_reach"))
    joined = islands.join(max_ends, bucket_keys)
    boundary_df = _aggregate_bounds(
        joined.filter(is_boundary), [*bucket_keys, overlaps_prior]
    )
    return (
        joined.filter(~is_boundary)
        .select(*keys, "start", "end")
        .union(_merge_overlapping(boundary_df, keys))
    )


def _merge_overlapping(intervals: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy("start")
    prior_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    gaps = intervals.withColumn("_after_gap", F.col("start") > prior_max_end)
    islands = gaps.withColumn("_stretch", F.count_if("_after_gap").over(window))
    return _aggregate_bounds(islands, [*keys, "_stretch"]).drop("_stretch")


def _aggregate_bounds(intervals: DataFrame, keys: Sequence) -> DataFrame:
    return intervals.groupBy(*keys).agg(
        F.min("start").alias("start"), F.max("end").alias("end")
    )
