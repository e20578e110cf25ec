"""Top-N selection and ranking within groups that may be very large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.operators.joins import lookup_join
from shipmeter.session import checkpoint


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, numbered from 1 in `rank_col`.

    Spark also applies the limit before the shuffle, so each task sends only its local top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)


def with_rank(
    rows: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's rank: 1 plus the number of rows in its group with a smaller `value_col`.

    Null values get a null rank. Only the distinct values of a group are sorted, not its rows.
    """
    preceding_frame = (
        Window.partitionBy(*keys)
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rank = 1 + F.coalesce(F.sum("_rows").over(preceding_frame), F.lit(0))
    ranks = (
        rows.filter(F.col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(F.count("*").alias("_rows"))
        .select(*keys, value_col, rank.alias(rank_col))
    )
    return lookup_join(rows, checkpoint(ranks), [*keys, value_col], "left").select(
        *rows.columns, rank_col
    )
