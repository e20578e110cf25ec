"""Union batches of rows and deduplicate record versions by key."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by name, keeping duplicates and filling missing columns with null."""
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)


def collapse_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per key with the maximum of each non-key column."""
    non_key_cols = (column for column in rows.columns if column not in keys)
    return rows.groupBy(*keys).agg(
        *(F.max(column).alias(column) for column in non_key_cols)
    )


def latest_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, according to the `order_by` columns.

    The remaining columns break ties, so the result does not depend on input order. Using an
    aggregate lets each task partially aggregate hot keys before the shuffle.
    """
    latest = rows.groupBy(*keys).agg(_last_row(rows, keys, order_by))
    return latest.select(*keys, "_row.*").select(*map(_quoted_col, rows.columns))


def deduplicate(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Like `latest_per_key`, but also count each key's rows (`copies`) and distinct `versions`."""
    versions = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    latest = versions.groupBy(*keys).agg(
        _last_row(rows, keys, order_by),
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
    )
    return latest.select("*", "_row.*").select(*rows.columns, "copies", "versions")


def _last_row(rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]) -> Column:
    tiebreaker_cols = (
        column for column in rows.columns if column not in (*keys, *order_by)
    )
    return F.max(F.struct(*order_by, *map(_quoted_col, tiebreaker_cols))).alias("_row")


def _quoted_col(name: str) -> Column:
    """Reference a column by its quoted name, since a load may add column names containing dots."""
    return F.col(f"`{name.replace('`', '``')}`")
