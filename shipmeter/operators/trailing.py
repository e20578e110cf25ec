"""Daily series of counts, sums and exact quantiles over trailing windows.

A date's window covers that date and the `lookback` days before it, so a lookback of 28 spans
29 dates. A date has a row if its window is non-empty, even if that date itself has no activity.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions.instants import date_array
from shipmeter.operators import quantiles
from shipmeter.operators.joins import join_null_safe
from shipmeter.operators.quantiles import (
    BUCKET,
    FREQUENCY,
    SMALL_KEY_ROWS,
    VALUE,
    Stats,
)
from shipmeter.session import checkpoint, shuffle_partitions

DAY = "day"
DATE = "date"
_LOOKBACK = "_lookback"

# The stats to compute for each window, keyed by lookback.
Windows = Mapping[int, Stats]

# Lookbacks of the long and short windows, in days, excluding the current date.
LONG_LOOKBACK_DAYS = 28
SHORT_LOOKBACK_DAYS = 7

# Spark sizes tasks by their input and does not account for each row being processed once per date.
_COUNTS_PER_TASK = 6_000


def rolling_stats(
    facts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    windows: Windows,
    end: date | None = None,
    small_key_rows: int = SMALL_KEY_ROWS,
) -> DataFrame:
    """Return one row per `date` and key, with the stats of each window.

    `facts` must have a `day`, the keys and a numeric `value_col`. The series ends at `end`, which
    defaults to the latest day across all keys. A row is emitted only if all its windows have data.
    """
    if keys:
        counts = checkpoint(
            quantiles.value_counts(
                facts, [*keys, DAY], value_col, _sum_columns(windows)
            )
        )
    else:
        counts = quantiles.as_unit_counts(
            facts, [DAY], value_col, _sum_columns(windows)
        )
    return rolling_stats_from_counts(counts, keys, windows, end, small_key_rows)


def rolling_stats_from_counts(
    counts: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    end: date | None = None,
    small_key_rows: int = SMALL_KEY_ROWS,
) -> DataFrame:
    """Compute `rolling_stats` from value counts per key and day, which should be cheap to reread.

    Most keys are small, and sorting their windows directly is by far the cheapest strategy. Large
    keys use bucketing. So does a series without keys, which takes two scans and shuffles only
    bucket counts and the values near its quantiles.
    """
    if not keys:
        return _rolling_stats_by_bucketing(counts, keys, windows, end, small_key_rows)
    tasks, max_day = _get_task_count_and_max_day(counts)
    series_kwargs = {"keys": keys, "windows": windows, "end": end or max_day}
    small_key_fn = partial(_rolling_stats_by_sorting, **series_kwargs, tasks=tasks)
    large_key_fn = partial(
        _rolling_stats_by_bucketing, **series_kwargs, bucket_rows=small_key_rows
    )
    return quantiles.dispatch_by_key_size(
        counts, keys, small_key_rows, small_key_fn, large_key_fn
    )


def explode_trailing_windows(
    facts: DataFrame, lookback: int | Column, end: date | None = None
) -> DataFrame:
    """Repeat each row for every `date`, up to `end` if given, whose window contains its `day`.

    This is equivalent to a range join of facts to a calendar, at `lookback + 1` rows per fact.
    """
    dates = date_array(F.col(DAY), last_window_date(lookback, end))
    return facts.withColumn(DATE, F.explode(dates))


def last_window_date(lookback: int | Column, end: date | None) -> Column:
    """Return the last date whose window contains the row's `day`, capped at `end`."""
    return F.least(F.date_add(DAY, lookback), F.lit(end))


def combine_windows(
    long: DataFrame, short: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Inner join two aggregated series on `date` and `keys`, using null-safe equality."""
    return join_null_safe(long, short, [DATE, *keys])


def _sum_columns(windows: Windows) -> list[str]:
    return [name for stats in windows.values() for name in stats.sums]


def _get_task_count_and_max_day(daily_counts: DataFrame) -> tuple[int, date | None]:
    """Return the number of tasks to use for the daily counts, and their latest day."""
    row_count, max_day = daily_counts.agg(F.count("*"), F.max(DAY)).first()
    return (
        min(
            shuffle_partitions(daily_counts.sparkSession),
            1 + row_count // _COUNTS_PER_TASK,
        ),
        max_day,
    )


def _rolling_stats_by_sorting(
    counts: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    end: date | None,
    tasks: int,
) -> DataFrame:
    """Compute rolling stats with one shuffle by key and a sliding frame over each key's days."""
    window = Window.partitionBy(*keys).orderBy("_day_number")
    window_exprs, quantile_exprs = {}, {}
    for lookback, stats in windows.items():
        frame, values_col = window.rangeBetween(-lookback, 0), f"_values_{lookback}"
        window_exprs[values_col] = F.sort_array(
            F.flatten(F.collect_list(VALUE).over(frame))
        )
        window_exprs[stats.count] = F.sum(FREQUENCY).over(frame)
        window_exprs.update({name: F.sum(name).over(frame) for name in stats.sums})
        for name, fraction in stats.quantiles.items():
            quantile_exprs[name] = quantiles.sorted_quantile(
                F.col(values_col), fraction
            )
    return (
        _series_dates(counts.repartition(tasks, *keys), keys, windows, end)
        .withColumn("_day_number", F.unix_date(DATE))
        .withColumns(window_exprs)
        .withColumns(quantile_exprs)
        .select(
            DATE, *keys, *(name for stats in windows.values() for name in stats.columns)
        )
    )


def _series_dates(
    counts: DataFrame, keys: Sequence[str], windows: Windows, end: date | None
) -> DataFrame:
    """Build each key's date spine with per-day values and totals, which are null on empty days."""
    total_cols = [FREQUENCY, *_sum_columns(windows)]
    repeated_values = F.array_repeat(VALUE, F.col(FREQUENCY).cast("int"))
    values = F.flatten(
        F.collect_list(F.when(F.col(VALUE).isNotNull(), repeated_values))
    )
    daily_aggregates = counts.groupBy(*keys, DAY).agg(
        values.alias(VALUE), *(F.sum(name).alias(name) for name in total_cols)
    )
    next_day = F.lead(DAY).over(Window.partitionBy(*keys).orderBy(DAY))
    fill_end = F.least(F.date_sub(next_day, 1), last_window_date(min(windows), end))
    is_source_day = F.col(DATE) == F.col(DAY)
    return (
        daily_aggregates.withColumn("_until", fill_end)
        .withColumn(DATE, F.explode(date_array(F.col(DAY), F.col("_until"))))
        .withColumns(
            {name: F.when(is_source_day, F.col(name)) for name in [VALUE, *total_cols]}
        )
    )


def _rolling_stats_by_bucketing(
    counts: DataFrame,
    keys: Sequence[str],
    windows: Windows,
    end: date | None,
    bucket_rows: int,
) -> DataFrame:
    """Compute all requested stats for all windows at once, then select each window's columns."""
    fractions = {
        name: q for stats in windows.values() for name, q in stats.quantiles.items()
    }
    combined_stats = Stats("_rows", fractions, _sum_columns(windows))
    results = _stats_per_lookback(
        counts, keys, list(windows), combined_stats, end, bucket_rows
    )
    if len(windows) > 1:
        results = checkpoint(results)
    window_results = (
        results.filter(F.col(_LOOKBACK) == lookback)
        .withColumnRenamed(combined_stats.count, stats.count)
        .select(DATE, *keys, *stats.columns)
        for lookback, stats in windows.items()
    )
    return reduce(partial(combine_windows, keys=keys), window_results)


def _stats_per_lookback(
    counts: DataFrame,
    keys: Sequence[str],
    lookbacks: list[int],
    stats: Stats,
    end: date | None,
    bucket_rows: int,
) -> DataFrame:
    """Compute stats per key, date and lookback.

    Only bucket counts are exploded across dates; values are then fetched for the target buckets.
    """
    group_keys = [*keys, DATE, _LOOKBACK]

    def find_targets(bucketed: DataFrame) -> DataFrame:
        daily_counts = checkpoint(
            quantiles.bucket_counts(bucketed, [*keys, DAY], stats)
        )
        tasks, max_day = _get_task_count_and_max_day(daily_counts)
        daily_counts = daily_counts.repartition(tasks, *keys, BUCKET)
        daily_counts = daily_counts.withColumn(_LOOKBACK, F.explode(F.lit(lookbacks)))
        exploded = explode_trailing_windows(
            daily_counts, F.col(_LOOKBACK), end or max_day
        )
        return quantiles.find_target_buckets(
            quantiles.bucket_counts(exploded, group_keys, stats), group_keys, stats
        )

    counts, targets = quantiles.locate_ranks(counts, keys, find_targets, bucket_rows)
    window_days = F.explode(F.sequence(F.date_sub(DATE, _LOOKBACK), F.col(DATE)))
    candidates = quantiles.join_values(
        targets.withColumn(DAY, window_days), counts, [*keys, DAY, BUCKET]
    )
    return quantiles.read_targets(candidates, group_keys, stats)
