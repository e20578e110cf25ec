"""Date spines and ordering for daily time series."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions.instants import date_array
from shipmeter.operators.trailing import DATE, DAY


def date_bounds(
    facts: DataFrame, keys: Sequence[str] = (), end: date | None = None
) -> DataFrame:
    """Return each key's first and last `day` as `start_day` and `end_day`; `end` overrides the last."""
    end_day = F.lit(end) if end else F.max(DAY)
    return facts.groupBy(*keys).agg(
        F.min(DAY).alias("start_day"), end_day.alias("end_day")
    )


def date_spine(bounds: DataFrame) -> DataFrame:
    """Expand each range from `date_bounds` into one row per `date`."""
    dates = date_array(F.col("start_day"), F.col("end_day"))
    return bounds.withColumn(DATE, F.explode(dates)).drop("start_day", "end_day")


def enumerate_distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the sorted distinct values of `column`, each with its `ordinal` and the `next` value.

    Intended for low-cardinality calendar columns, such as dates or nightly run timestamps.
    """
    sorted_values = df.agg(F.sort_array(F.collect_set(column)).alias("_all"))
    indexed = sorted_values.select(
        "_all", F.posexplode("_all").alias("ordinal", column)
    )
    return indexed.select(
        column, "ordinal", F.get("_all", F.col("ordinal") + 1).alias("next")
    )


def order_by_date(series: DataFrame, descending: bool = True) -> DataFrame:
    """Sort a daily series by date, newest first by default."""
    return series.orderBy(DATE, ascending=not descending)
