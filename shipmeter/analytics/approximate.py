"""Approximate metrics from daily sketches, which are bounded in size and mergeable over any period.

Row counts remain exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import SECONDS_PER_HOUR
from shipmeter.operators.pull_requests import exclude_bots
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.operators.trailing import (
    DATE,
    DAY,
    LONG_LOOKBACK_DAYS,
    explode_trailing_windows,
)
from shipmeter.schemas import TEAM
from shipmeter.session import checkpoint

# A KLL sketch of this size takes about 10 kB and has a rank error below 0.7% at 99% confidence.
QUANTILE_SKETCH_SIZE = 400

# A HyperLogLog sketch with 2 ** 14 registers has a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def approx_process_time_history(
    pull_requests: DataFrame, lookback: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Estimate the organisation's rolling median lead time, shuffling only sketches."""
    return (
        _expand_to_trailing_windows(_build_lead_time_sketches(pull_requests), lookback)
        .groupBy(DATE)
        .agg(*_merge_sketches())
        .select(
            DATE, "pr_count", _quantile_hours(0.5).alias("process_time_hour_median")
        )
    )


def daily_lead_time_summaries(pull_requests: DataFrame) -> DataFrame:
    """Build a row count and lead-time sketch per repository and merge day, for storage."""
    return _build_lead_time_sketches(pull_requests, pr.repository())


def team_lead_time_from_summaries(
    summaries: DataFrame, owners: DataFrame, unit: str = "quarter"
) -> DataFrame:
    """Estimate each team's lead time per `week`, `month`, `quarter` or `year`."""
    return (
        attribute_to_teams(summaries, owners)
        .groupBy(TEAM, F.trunc(DAY, unit).alias(f"{unit}_start"))
        .agg(*_merge_sketches())
        .withColumns(
            {
                "hours_median": _quantile_hours(0.5),
                "hours_90pctile": _quantile_hours(0.9),
            }
        )
        .drop("sketch")
    )


def approx_active_contributors(
    pull_requests: DataFrame, lookback: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Estimate how many distinct developers and repositories had a merge per trailing window."""
    metric_columns = {
        "active_developers": F.col("author.login"),
        "active_repositories": F.col("repository.nameWithOwner"),
    }
    sketches = (
        _build_distinct_sketch(col).alias(name) for name, col in metric_columns.items()
    )
    daily_sketches = (
        exclude_bots(pull_requests)
        .groupBy(pr.merge_day().alias(DAY))
        .agg(F.count("*").alias("pr_count"), *sketches)
    )
    estimates = (
        F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
        for name in metric_columns
    )
    windows = _expand_to_trailing_windows(daily_sketches, lookback).groupBy(DATE)
    return windows.agg(F.sum("pr_count").alias("pr_count"), *estimates)


def _build_distinct_sketch(col: Column) -> Column:
    """Build an HLL sketch, hashing the values first because the sketch ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(col.isNotNull(), F.xxhash64(col)), DISTINCT_SKETCH_BITS
    )


def _build_lead_time_sketches(pull_requests: DataFrame, *keys: Column) -> DataFrame:
    sketch = F.kll_sketch_agg_bigint(pr.lead_seconds(), QUANTILE_SKETCH_SIZE)
    return (
        exclude_bots(pull_requests)
        .groupBy(*keys, pr.merge_day().alias(DAY))
        .agg(F.count("*").alias("pr_count"), sketch.alias("sketch"))
    )


def _merge_sketches() -> tuple[Column, Column]:
    merged_sketch = F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE)
    return F.sum("pr_count").alias("pr_count"), merged_sketch.alias("sketch")


def _expand_to_trailing_windows(daily: DataFrame, lookback: int) -> DataFrame:
    daily = checkpoint(daily)
    return explode_trailing_windows(daily, lookback, daily.agg(F.max(DAY)).first()[0])


def _quantile_hours(quantile: float) -> Column:
    seconds = F.kll_sketch_get_quantile_bigint("sketch", F.lit(quantile))
    return F.when(F.kll_sketch_get_n_bigint("sketch") > 0, seconds / SECONDS_PER_HOUR)
