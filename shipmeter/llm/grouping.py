"""Grouped operations that never hold a whole group in memory, regardless of its size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter.llm.corpus import KEY, Columns, as_columns, map_partitions
from shipmeter.operators.joins import get_balanced_split_count


def with_group_aggregates(
    df: DataFrame, key: str, *aggregates: Column, having: Column | None = None
) -> DataFrame:
    """Add per-`key` `aggregates` to each row, keeping only the groups that satisfy `having`.

    A window would send a whole group to one task. To avoid that skew, groups are pre-aggregated,
    rows are salted by document key, and aggregates are replicated only for their group's salts.
    """
    salted = df.withColumn(
        "_salt", F.pmod(F.hash(*KEY), F.lit(get_balanced_split_count(df.sparkSession)))
    )
    groups = salted.groupBy(key).agg(*aggregates, F.collect_set("_salt").alias("_salt"))
    if having is not None:
        groups = groups.filter(having)
    replicated = groups.withColumn("_salt", F.explode("_salt"))
    return salted.join(replicated.hint("merge"), [key, "_salt"]).drop("_salt")


def stream_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    value_cols: Sequence[str],
    func: Callable[[Iterator[tuple]], Iterable[tuple]],
    schema: str,
) -> DataFrame:
    """Apply `func` to each group and return its rows of `schema`, prefixed with the group keys.

    `func` receives an iterator of `(*order_cols, *value_cols)` tuples sorted by `order_cols`. Unlike
    `map_groups`, this never materialises a whole group and sends small groups to Python in batches.
    """
    key_schema = (f"{key} {dtype}" for key, dtype in df.select(*keys).dtypes)
    schema = ", ".join([*key_schema, schema])
    output_cols, n_keys = StructType.fromDDL(schema).names, len(keys)

    def process_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[Columns]:
        results, batch_ended = [], False

        def iter_records() -> Iterator[tuple[tuple, tuple]]:
            nonlocal batch_ended
            for batch in batches:
                columns = [column.to_pylist() for column in batch.columns]
                yield from zip(zip(*columns[:n_keys]), zip(*columns[n_keys:]))
                batch_ended = True

        for key, group in groupby(iter_records(), itemgetter(0)):
            results += [(*key, *result) for result in func(map(itemgetter(1), group))]
            if batch_ended:
                yield as_columns(results, *output_cols)
                results, batch_ended = [], False
        yield as_columns(results, *output_cols)

    partitioned = df.select(*keys, *order_cols, *value_cols).repartition(*keys)
    return map_partitions(
        partitioned.sortWithinPartitions(*keys, *order_cols), process_partition, schema
    )
