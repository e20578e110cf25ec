"""Equi-joins that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.operators.sketches import (
    KEY_HASH,
    NUM_SPLITS,
    KeyBloomFilter,
    heavy_hitters,
)
from shipmeter.session import checkpoint, shuffle_partitions, get_conf_bytes

# Per-row overhead in a broadcast hash table, on top of the row's size as a string.
_BYTES_PER_ROW = 32

# Hot-key splits are smaller than a partition, so hash collisions between them cause little skew.
_PIECES_PER_PARTITION = 4

# Types whose values are deterministic on recomputation, unlike a floating-point sum.
_EXACT_TYPES = ("string", "bigint", "int", "date", "timestamp")


def lookup_join(
    facts: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join facts with potentially skewed keys to a lookup table with few rows per key.

    The lookup is broadcast if its measured size is within the session's broadcast threshold;
    otherwise the join is salted. The lookup is read twice, so checkpoint it if it is expensive.
    `how` is `inner`, `left`, `left_semi` or `left_anti`.
    """
    if fits_broadcast(lookup):
        return facts.join(F.broadcast(lookup), list(on), how)
    return salted_join(facts, lookup, on, how)


class SparseLookup:
    """A lookup table prepared once for repeated inner joins in which many facts have no match.

    If it is too large to broadcast, a Bloom filter on its keys drops unmatched facts before the
    shuffle. If `all_facts`, a superset of every join's facts, is given, hot keys are detected once
    and reused across joins.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], all_facts: DataFrame | None = None
    ) -> None:
        self._rows, self._on = rows, list(on)
        self._filter = self._hot = None
        if not fits_broadcast(rows):
            self._rows = checkpoint(rows)
            self._filter = KeyBloomFilter(self._rows, on)
            if all_facts is not None:
                self._hot = _find_hot_keys(self._screened(all_facts), on)

    def join(self, facts: DataFrame) -> DataFrame:
        """Inner join `facts` to the lookup table."""
        if self._filter is None:
            return facts.join(F.broadcast(self._rows), self._on)
        return salted_join(self._screened(facts), self._rows, self._on, hot=self._hot)

    def _screened(self, facts: DataFrame) -> DataFrame:
        return (
            self._filter.screen(facts)
            if _key_types_match(facts, self._rows, self._on)
            else facts
        )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether the measured size of `rows` is within `spark.sql.autoBroadcastJoinThreshold`."""
    threshold = get_conf_bytes(
        rows.sparkSession, "spark.sql.autoBroadcastJoinThreshold"
    )
    if threshold <= 0:
        return False
    row_bytes = F.octet_length(F.struct("*").cast("string")) + _BYTES_PER_ROW
    # Limit the scan: at this row count, the per-row overhead alone exceeds the threshold.
    sizes = rows.select(row_bytes.alias("bytes")).limit(threshold // _BYTES_PER_ROW + 1)
    return (sizes.agg(F.sum("bytes")).first()[0] or 0) <= threshold


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    hot: DataFrame | None = None,
) -> DataFrame:
    """Run a shuffle join, salting hot keys to spread their facts across several tasks.

    Only lookup rows with hot keys are replicated. Hot keys are taken from `hot` if given, and
    otherwise detected in the facts with `heavy_hitters`.
    """
    # Force a sort-merge join, as Spark can badly underestimate the lookup's size and broadcast it.
    lookup = lookup.hint("merge")
    hot = _find_hot_keys(facts, on) if hot is None else hot
    if hot.isEmpty() or not _key_types_match(facts, lookup, on):
        return facts.join(lookup, list(on), how)

    def with_num_splits(df: DataFrame) -> DataFrame:
        return df.join(
            F.broadcast(hot), F.xxhash64(*on) == F.col(KEY_HASH), "left"
        ).drop(KEY_HASH)

    num_salts = F.coalesce(NUM_SPLITS, F.lit(1))
    salted = with_num_splits(facts).withColumn(
        "_salt", F.pmod(deterministic_salt(facts), num_salts)
    )
    replicated = with_num_splits(lookup).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted.join(replicated, [*on, "_salt"], how).drop("_salt", NUM_SPLITS)


def deterministic_salt(rows: DataFrame) -> Column:
    """Return a salt that separates rows with equal keys, even duplicates in different partitions.

    Unlike a random salt, it sends each row to the same partition when a task is retried.
    """
    exact_cols = (
        rows[index]
        for index, (_, dtype) in enumerate(rows.dtypes)
        if dtype in _EXACT_TYPES
    )
    return F.xxhash64(F.spark_partition_id(), *exact_cols)


def get_balanced_split_count(spark: SparkSession) -> int:
    """Return the number of equal splits needed to balance work across shuffle partitions."""
    return _PIECES_PER_PARTITION * shuffle_partitions(spark)


def _find_hot_keys(facts: DataFrame, on: Sequence[str]) -> DataFrame:
    return heavy_hitters(facts, on, get_balanced_split_count(facts.sparkSession))


def _key_types_match(facts: DataFrame, lookup: DataFrame, on: Sequence[str]) -> bool:
    """Check whether the join keys have the same types on both sides.

    Equal keys of different types hash differently, so callers fall back to a plain Spark join.
    """
    return facts.select(*on).dtypes == lookup.select(*on).dtypes


def join_null_safe(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join with null keys treated as equal, as in `groupBy`, keeping the left key columns."""
    key_aliases = {key: f"_right_{key}" for key in on}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left.join(right.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
