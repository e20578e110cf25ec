"""Daily totals over date spans, at a cost independent of span length."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.operators.trailing import DATE, DAY, last_window_date

FIRST_DATE = "first_date"
LAST_DATE = "last_date"


def daily_totals(
    spans: DataFrame, keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Sum `measures` per key and `date` over the spans that cover that date.

    A span runs from `first_date` to `last_date`, inclusive. It emits a positive delta on its first
    date and a negative delta after its last, so the running sum has at most one row per key and
    date. Null measures count as 0, and dates not covered by any span are omitted.
    """
    total_cols = ["_spans", *measures]
    spans = spans.filter(F.col(FIRST_DATE) <= F.col(LAST_DATE)).withColumn(
        "_spans", F.lit(1)
    )

    def build_delta(effective_date: Column, sign: int) -> Column:
        amounts = (
            (F.coalesce(name, F.lit(0)) * sign).alias(name) for name in total_cols
        )
        return F.struct(effective_date.alias(DATE), *amounts)

    boundary_deltas = F.array(
        build_delta(F.col(FIRST_DATE), 1), build_delta(F.date_add(LAST_DATE, 1), -1)
    )
    daily_deltas = (
        spans.select(*keys, F.inline(boundary_deltas))
        .groupBy(*keys, DATE)
        .agg(*(F.sum(name).alias(name) for name in total_cols))
    )
    window = Window.partitionBy(*keys).orderBy(DATE)
    intervals = daily_deltas.select(
        *keys,
        F.col(DATE).alias(FIRST_DATE),
        F.date_sub(F.lead(DATE).over(window), 1).alias(LAST_DATE),
        *(F.sum(name).over(window).alias(name) for name in total_cols),
    )
    dates = F.explode(F.sequence(FIRST_DATE, LAST_DATE)).alias(DATE)
    return intervals.filter(F.col("_spans") > 0).select(dates, *keys, *measures)


def window_spans(facts: DataFrame, lookback: int, end: date | None) -> DataFrame:
    """Add the span of dates, up to `end`, whose trailing windows contain each row's `day`."""
    return facts.withColumns(
        {FIRST_DATE: F.col(DAY), LAST_DATE: last_window_date(lookback, end)}
    )


def distinct_window_spans(
    facts: DataFrame,
    keys: Sequence[str],
    item_col: str,
    lookback: int,
    end: date | None,
) -> DataFrame:
    """Build `window_spans` that cover a date once per non-null item, for exact distinct counts.

    Each span ends before the item's next occurrence, so an item's spans never overlap.
    """
    item_days = (
        facts.filter(F.col(item_col).isNotNull())
        .select(*keys, item_col, DAY)
        .distinct()
    )
    next_day = F.lead(DAY).over(Window.partitionBy(*keys, item_col).orderBy(DAY))
    spans = window_spans(item_days, lookback, end)
    return spans.withColumn(LAST_DATE, F.least(LAST_DATE, F.date_sub(next_day, 1)))
