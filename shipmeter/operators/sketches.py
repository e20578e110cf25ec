"""Bounded-size sketches of join keys that can be broadcast at any scale.

Both sketches identify keys by hash, so key columns must have the same types wherever they are used.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.session import checkpoint

KEY_HASH = "_key_hash"
NUM_SPLITS = "_pieces"

# A filter of this many 64-bit words is about 40 MB when broadcast and is sized for 4 million keys.
MAX_FILTER_WORDS = 1 << 20
_KEYS_PER_WORD = 4
_BITS_PER_KEY = 5

# This many counters per split keeps the error in a key's estimated row count under half a split.
_COUNTERS_PER_SPLIT = 8
_MAX_COUNTERS = 1_000_000


class KeyBloomFilter:
    """A Bloom filter of the keys in `rows`, stored as a table of 64-bit words.

    Each key sets bits in a single word. The false positive rate is about 1 in 200, and rises when
    the number of keys exceeds the capacity of `max_words`.
    """

    def __init__(
        self, rows: DataFrame, on: Sequence[str], max_words: int = MAX_FILTER_WORDS
    ) -> None:
        num_words = min(max_words, rows.count() // _KEYS_PER_WORD + 1)
        key_hash = F.xxhash64(*on)
        one = F.lit(1).cast("long")
        bit_positions = (
            F.shiftright(key_hash, 6 * index).bitwiseAND(63)
            for index in range(_BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", one, position.cast("int"))
            for position in bit_positions
        )
        self._word = F.shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % num_words
        self._mask = reduce(Column.bitwiseOR, bits)
        by_word = rows.groupBy(self._word.alias("_word"))
        self._table = checkpoint(by_word.agg(F.bit_or(self._mask).alias("_bits")))

    def screen(self, rows: DataFrame) -> DataFrame:
        """Return all rows with a matching key, plus a few false positives, without a shuffle."""
        return self._join(rows, "left_semi")

    def rejects(self, rows: DataFrame) -> DataFrame:
        """Return the rows that `screen` drops, whose keys are definitely not in the filter."""
        return self._join(rows, "left_anti")

    def _join(self, rows: DataFrame, how: str) -> DataFrame:
        has_bits = F.col("_bits").bitwiseAND(self._mask) == self._mask
        join_condition = (self._word == F.col("_word")) & has_bits
        return rows.join(F.broadcast(self._table), join_condition, how)


def heavy_hitters(rows: DataFrame, on: Sequence[str], num_splits: int) -> DataFrame:
    """Find the skewed keys that account for more than `1 / num_splits` of the rows.

    The result has fewer than `num_splits` rows, each with a key's `KEY_HASH` and the number of
    equal-sized splits it needs (`NUM_SPLITS`). Each task builds a frequent-items sketch, and the
    sketches are merged in two stages. Unlike exact counts, they do not grow with key cardinality.
    """
    num_counters = F.lit(min(_COUNTERS_PER_SPLIT * num_splits, _MAX_COUNTERS))
    merge_group = (F.spark_partition_id() % math.isqrt(num_splits)).alias("merger")
    partial_sketch = F.call_function(
        "approx_top_k_accumulate", F.col(KEY_HASH), num_counters
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), num_counters
    )
    top_keys = F.call_function(
        "approx_top_k_estimate", merged_sketch, F.lit(min(num_splits, _MAX_COUNTERS))
    )
    return checkpoint(
        rows.select(F.xxhash64(*on).alias(KEY_HASH), merge_group)
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), F.count("*").alias("rows"))
        # Spark cannot merge zero sketches; grouping by a constant yields no group for empty input.
        .groupBy(F.lit(True))
        .agg(top_keys.alias("largest"), F.sum("rows").alias("rows"))
        .select("rows", F.inline("largest"))
        .select(
            F.col("item").alias(KEY_HASH),
            F.ceil(num_splits * F.expr("count / rows")).alias(NUM_SPLITS),
        )
        .filter(F.col(NUM_SPLITS) > 1)
    )
