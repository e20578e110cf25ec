"""Exact, interpolated quantiles for groups of any size.

Spark's `percentile` keeps all distinct values of a group in the memory of one task, so it is used
only for groups known to be small. Large groups are aggregated into a histogram instead. The bucket
counts identify the buckets that contain the target ranks, and only those buckets are sorted. A task
processes either a group's bucket counts or the distinct values of one bucket, and neither grows
with the number of rows.

Integers use fixed buckets that each cover few distinct values. Floating-point values can be dense
in any interval, so their bucket boundaries come from a quantile sketch, and oversized target
buckets are split again.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shipmeter.operators.joins import (
    get_balanced_split_count,
    fits_broadcast,
    join_null_safe,
    lookup_join,
)
from shipmeter.operators.nested import with_column_evaluated_once
from shipmeter.session import checkpoint

VALUE = "value"
FREQUENCY = "frequency"
BUCKET = "_bucket"

# A key is small, and processed by one task, if it has at most `SMALL_KEY_ROWS` rows and no more
# than an even share of all rows. Keys with at most `TINY_KEY_ROWS` rows skip the share check.
SMALL_KEY_ROWS = 200_000
TINY_KEY_ROWS = 20_000

# Each pass splits a bucket at up to 2 ** 8 - 1 boundaries, estimated by a sketch of this accuracy.
_BORDER_BITS = 8
_SKETCH_ACCURACY = 2000


@dataclass(frozen=True)
class Stats:
    """The statistics to compute for each group.

    `count` names the row count column, which includes rows with a null value. `quantiles` maps
    column names to fractions; quantiles ignore nulls and are null if there are no values. `sums`
    lists the columns to sum.
    """

    count: str
    quantiles: Mapping[str, float] = field(default_factory=dict)
    sums: Sequence[str] = ()

    def __post_init__(self) -> None:
        if not all(0 <= fraction <= 1 for fraction in self.quantiles.values()):
            raise ValueError(
                f"quantiles must lie between 0 and 1: {dict(self.quantiles)}"
            )

    @property
    def columns(self) -> list[str]:
        """The output columns, in order."""
        return [self.count, *self.quantiles, *self.sums]


def group_stats(
    rows: DataFrame,
    keys: Sequence[str],
    value: str,
    stats: Stats,
    small_key_rows: int = SMALL_KEY_ROWS,
    reread: bool = False,
) -> DataFrame:
    """Return one row per group with its keys and the `stats` of the numeric column `value`.

    By default, the input is read once and its value counts are checkpointed. For a direct table
    scan, `reread` is cheaper: it scans a few times but shuffles little data for large groups.
    """
    if reread:
        counts = as_unit_counts(rows, keys, value, stats.sums)
    else:
        counts = checkpoint(value_counts(rows, keys, value, stats.sums))
    return group_stats_from_counts(counts, keys, stats, small_key_rows)


def group_stats_from_counts(
    all_counts: DataFrame,
    keys: Sequence[str],
    stats: Stats,
    small_key_rows: int = SMALL_KEY_ROWS,
) -> DataFrame:
    """Compute `group_stats` from value counts, which are read repeatedly and may repeat a value."""

    def aggregate_in_memory(counts: DataFrame) -> DataFrame:
        fractions = F.lit(list(stats.quantiles.values())).cast("array<double>")
        percentiles = F.percentile(VALUE, fractions, F.col(FREQUENCY))
        return counts.groupBy(*keys).agg(
            F.sum(FREQUENCY).alias(stats.count),
            *(
                percentiles[index].alias(name)
                for index, name in enumerate(stats.quantiles)
            ),
            *_sum_columns(stats.sums),
        )

    def find_targets(bucketed: DataFrame) -> DataFrame:
        return find_target_buckets(bucket_counts(bucketed, keys, stats), keys, stats)

    def aggregate_by_bucketing(counts: DataFrame) -> DataFrame:
        counts, targets = locate_ranks(counts, keys, find_targets, small_key_rows)
        return read_targets(join_values(targets, counts, [*keys, BUCKET]), keys, stats)

    return dispatch_by_key_size(
        all_counts, keys, small_key_rows, aggregate_in_memory, aggregate_by_bucketing
    )


def with_group_stats(
    rows: DataFrame, keys: Sequence[str], value: str, stats: Stats
) -> DataFrame:
    """Add each group's `stats` to its rows, like a window aggregate over the whole group."""
    per_group = group_stats(rows, keys, value, stats, reread=True)
    # Join on a struct so that null keys match too.
    group_key = F.struct(*keys).alias("_group")
    lookup = checkpoint(per_group.select(group_key, *stats.columns))
    return lookup_join(rows.select("*", group_key), lookup, ["_group"]).drop("_group")


def value_counts(
    rows: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Count each value per key. The counts are sufficient for quantiles and cheap to shuffle."""
    return rows.groupBy(*keys, F.col(value).alias(VALUE)).agg(
        F.count("*").alias(FREQUENCY), *_sum_columns(sums)
    )


def as_unit_counts(
    rows: DataFrame, keys: Sequence[str], value: str, sums: Sequence[str] = ()
) -> DataFrame:
    """Project rows to the `value_counts` columns with a frequency of 1, avoiding a shuffle."""
    return rows.select(
        *keys, F.col(value).alias(VALUE), F.lit(1).alias(FREQUENCY), *sums
    )


def dispatch_by_key_size(
    counts: DataFrame,
    keys: Sequence[str],
    limit: int,
    small_key_fn: Callable[[DataFrame], DataFrame],
    large_key_fn: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Process small keys (at most `limit` rows) and large keys separately and union the results."""
    keyed = counts.withColumn("_key", F.struct(*keys))
    key_sizes = keyed.groupBy("_key").agg(F.sum(FREQUENCY).alias("_rows"))
    rows_per_split = key_sizes.agg(F.sum("_rows")).scalar() / get_balanced_split_count(
        counts.sparkSession
    )
    threshold = F.least(F.greatest(rows_per_split, F.lit(TINY_KEY_ROWS)), F.lit(limit))
    large_keys = checkpoint(key_sizes.filter(F.col("_rows") > threshold))
    if large_keys.isEmpty():
        return small_key_fn(counts)
    flagged = lookup_join(keyed, large_keys, ["_key"], "left")
    is_large = F.col("_rows").isNotNull()
    return small_key_fn(flagged.filter(~is_large)).unionByName(
        large_key_fn(flagged.filter(is_large))
    )


def locate_ranks(
    counts: DataFrame,
    keys: Sequence[str],
    find_targets: Callable[[DataFrame], DataFrame],
    bucket_rows: int,
) -> tuple[DataFrame, DataFrame]:
    """Return the counts with a `BUCKET` column, and the target buckets chosen by `find_targets`.

    For non-integer types, target buckets are split until each has a single value or at most
    `bucket_rows` rows. Each sub-bucket gets under 1% of its parent, so even a trillion rows need
    only a few passes.
    """
    if isinstance(counts.schema[VALUE].dataType, IntegralType):
        counts = counts.withColumn(BUCKET, _fixed_bucket())
        return counts, find_targets(counts)
    initial_bucket = F.when(F.col(VALUE).isNotNull(), F.lit(0).cast("long"))
    counts_to_split = counts = counts.withColumns(
        {VALUE: F.col(VALUE).cast("double"), BUCKET: initial_bucket}
    )
    bucket_key = F.struct(*keys, BUCKET).alias("_cell")
    while True:
        counts = _cut(
            counts.select("*", bucket_key),
            _borders(counts_to_split.select(bucket_key, VALUE)),
        )
        targets = checkpoint(find_targets(counts))
        oversized = targets.filter(
            (F.col(BUCKET) % 2 == 0) & (F.col("_held") > bucket_rows)
        )
        if oversized.isEmpty():
            return counts, targets
        oversized_keys = checkpoint(oversized.select(bucket_key).distinct())
        counts_to_split = lookup_join(
            counts.select("*", bucket_key), oversized_keys, ["_cell"], "left_semi"
        )


def _fixed_bucket() -> Column:
    """Return the bucket ID of an integer. Buckets widen with magnitude, so they suit any unit.

    A century in seconds takes 4,400 buckets; the bucket containing one day is 2,000 seconds wide.
    """
    return F.floor(3 * F.cbrt(VALUE))


def _borders(values: DataFrame) -> DataFrame:
    """Estimate sorted equi-depth boundaries for each `_cell`, merging one sketch per core."""
    num_splits = 1 << _BORDER_BITS
    fractions = F.expr(
        f"array({', '.join(f'{n / num_splits}D' for n in range(1, num_splits))})"
    )
    approx_quantiles = F.percentile_approx(VALUE, fractions, _SKETCH_ACCURACY)
    num_cores = values.sparkSession.sparkContext.defaultParallelism
    by_bucket = (
        values.filter(F.col(VALUE).isNotNull()).coalesce(num_cores).groupBy("_cell")
    )
    return checkpoint(
        by_bucket.agg(
            F.sort_array(F.array_distinct(approx_quantiles)).alias("_borders")
        )
    )


def _cut(counts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Split the buckets that have `boundaries` and renumber all buckets in value order.

    Each boundary value gets its own odd-numbered bucket, so repeated values cannot stall splitting.
    """
    rows = lookup_join(counts, boundaries, ["_cell"], "left").withColumn(
        "_passed", F.lit(0)
    )
    for bit in reversed(range(_BORDER_BITS)):
        probe_position = F.col("_passed") + (1 << bit)
        exceeds_boundary = F.get("_borders", probe_position - 1) < F.col(VALUE)
        rows = rows.withColumn(
            "_passed",
            F.when(exceeds_boundary, probe_position).otherwise(F.col("_passed")),
        )
    is_single_value = (F.col(BUCKET) % 2 == 1) | F.get(
        "_borders", "_passed"
    ).eqNullSafe(F.col(VALUE))
    bucket_id = 2 * (
        F.col(BUCKET) * (1 << _BORDER_BITS) + F.col("_passed")
    ) + is_single_value.cast("int")
    return with_column_evaluated_once(rows, BUCKET, bucket_id).drop(
        "_cell", "_borders", "_passed"
    )


def bucket_counts(counts: DataFrame, keys: Sequence[str], stats: Stats) -> DataFrame:
    """Aggregate frequencies and sums per group and bucket."""
    return counts.groupBy(*keys, BUCKET).agg(*_sum_columns([FREQUENCY, *stats.sums]))


def find_target_buckets(
    buckets: DataFrame, keys: Sequence[str], stats: Stats
) -> DataFrame:
    """Return the buckets that contain a target rank, each with its group's totals.

    `_size` is the group's number of non-null values and `_below` is the number in lower buckets.
    A group with no target ranks keeps its first bucket so that it still appears in the output.
    """
    window = Window.partitionBy(*keys).orderBy(BUCKET)
    preceding_frame = window.rowsBetween(Window.unboundedPreceding, -1)
    full_frame = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_null_count = F.when(F.col(BUCKET).isNotNull(), F.col(FREQUENCY)).otherwise(0)
    with_totals = buckets.select(
        *keys,
        BUCKET,
        non_null_count.alias("_held"),
        F.sum(non_null_count).over(preceding_frame).alias("_below"),
        F.sum(non_null_count).over(full_frame).alias("_size"),
        F.sum(FREQUENCY).over(full_frame).alias(stats.count),
        *(F.sum(name).over(full_frame).alias(name) for name in stats.sums),
    )
    start_rank = F.coalesce("_below", F.lit(0))
    contains_rank = (
        rank.between(start_rank, start_rank + F.col("_held") - 1)
        for fraction in stats.quantiles.values()
        for rank in _bounding_ranks(F.col("_size"), fraction)
    )
    is_placeholder = F.col("_below").isNull() & (
        (F.col("_size") == 0) | F.lit(not stats.quantiles)
    )
    return with_totals.filter(reduce(or_, contains_rank, is_placeholder)).withColumn(
        "_below", start_rank
    )


def join_values(targets: DataFrame, counts: DataFrame, on: Sequence[str]) -> DataFrame:
    """Join target buckets to their distinct values, filtering before the shuffle if possible."""
    targets = checkpoint(targets)
    if fits_broadcast(targets):
        targets = F.broadcast(targets)
        counts = join_null_safe(counts, targets.select(*on), on, "left_semi")
    else:
        targets = targets.hint("merge")
    return join_null_safe(
        counts.groupBy(*on, VALUE).agg(*_sum_columns([FREQUENCY])), targets, on
    )


def read_targets(candidates: DataFrame, keys: Sequence[str], stats: Stats) -> DataFrame:
    """Compute each group's stats from its target buckets joined to their value counts."""
    cumulative_frame = (
        Window.partitionBy(*keys, BUCKET)
        .orderBy(VALUE)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    ranked = candidates.withColumn(
        "_reach", F.col("_below") + F.sum(FREQUENCY).over(cumulative_frame)
    )

    def compute_quantile(fraction: float) -> Column:
        low, high = (
            F.min(F.when(F.col("_reach") > rank, F.col(VALUE)))
            for rank in _bounding_ranks(F.col("_size"), fraction)
        )
        return _interpolate(low, high, F.max("_size"), fraction)

    return ranked.groupBy(*keys).agg(
        F.max(stats.count).alias(stats.count),
        *(
            compute_quantile(fraction).alias(name)
            for name, fraction in stats.quantiles.items()
        ),
        *(F.max(name).alias(name) for name in stats.sums),
    )


def sorted_quantile(values: Column, fraction: float) -> Column:
    """Return the quantile of an ascending array without nulls, or null if the array is empty."""
    size = F.array_size(values)
    low, high = (
        F.get(values, rank.cast("int")) for rank in _bounding_ranks(size, fraction)
    )
    return _interpolate(low, high, size, fraction)


def _bounding_ranks(size: Column, fraction: float) -> tuple[Column, Column]:
    position = (size - 1) * float(fraction)
    return F.floor(position), F.ceil(position)


def _interpolate(low: Column, high: Column, size: Column, fraction: float) -> Column:
    position = (size - 1) * float(fraction)
    return low + (high.cast("double") - low) * (position - F.floor(position))


def _sum_columns(columns: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in columns]
