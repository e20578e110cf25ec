"""Linear trends and change point detection for weekly team metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.operators.versions import union_all
from shipmeter.schemas import TEAM
from shipmeter.session import checkpoint

# Minimum observed weeks on each side of a change point, and minimum score in standard errors.
# The threshold is high because the score is the maximum over about a hundred candidate dates.
MIN_WEEKS = 6
MIN_SCORE = 4.5

# Weeks with merges on fewer days than this are partially imported and excluded from deploy series.
MIN_IMPORTED_DAYS = 4

# Variance floors for the weekly signals. Without them, a one-hour change in a stable lead time, or
# a few releases by a team that rarely deploys, would be detected as a change point.
MIN_LEAD_TIME_NOISE = 0.01
MIN_DEPLOY_NOISE = 0.1


def compute_weekly_team_metrics(
    pull_requests: DataFrame, owners: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Compute median human-authored lead time and release count per team and week with a merge."""
    facts = pull_requests.select(
        pr.repository(),
        pr.merge_period("week"),
        F.when(pr.is_human(), pr.lead_hours()).alias("hours"),
        rule.matches().cast("long").alias("deploy_count"),
    )
    stats = Stats("merge_count", {"hours_median": 0.5}, ["deploy_count"])
    return group_stats(
        attribute_to_teams(facts, owners), [TEAM, "week_start"], "hours", stats
    )


def lead_time_trend_by_team(
    pull_requests: DataFrame, owners: DataFrame, origin: date
) -> DataFrame:
    """Fit a least-squares line to each team's weekly medians, with the intercept at `origin`."""
    weeks_since_origin = F.datediff("week_start", F.lit(origin)) / 7
    return (
        compute_weekly_team_metrics(pull_requests, owners)
        .filter(F.col("hours_median").isNotNull())
        .groupBy(TEAM)
        .agg(
            F.count("*").alias("week_count"),
            F.regr_slope("hours_median", weeks_since_origin).alias(
                "slope_hours_per_week"
            ),
            F.regr_intercept("hours_median", weeks_since_origin).alias(
                "intercept_hours"
            ),
        )
    )


def lead_time_change_points(
    pull_requests: DataFrame, owners: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Detect sustained level shifts in each team's `lead_time_hours` and `deploys_per_week`.

    Each row has the change date (a Monday) and the typical weekly level and week count of the
    segments on either side. Lead times are log-transformed and counts square-root-transformed to
    stabilise variance. Weeks the importer missed are excluded rather than counted as zero deploys.
    """
    weekly_metrics = checkpoint(
        compute_weekly_team_metrics(pull_requests, owners, rule)
    )
    level = F.col("level")
    lead_times = (
        weekly_metrics.select(TEAM, "week_start", F.col("hours_median").alias("level"))
        .filter(level.isNotNull())
        .withColumn("metric", F.lit("lead_time_hours"))
        .withColumn("signal", F.log1p(F.greatest(level, F.lit(0))))
        .withColumn("min_noise", F.lit(MIN_LEAD_TIME_NOISE))
    )
    deploys = (
        _filter_observed_weeks(weekly_metrics, pull_requests)
        .join(weekly_metrics, [TEAM, "week_start"], "left")
        .select(
            TEAM, "week_start", F.coalesce("deploy_count", F.lit(0.0)).alias("level")
        )
        .withColumn("metric", F.lit("deploys_per_week"))
        .withColumn("signal", F.sqrt(level + 3 / 8))
        .withColumn("min_noise", F.lit(MIN_DEPLOY_NOISE))
    )
    keys = [TEAM, "metric"]
    is_lead_time = F.col("metric") == "lead_time_hours"
    mean_level = F.when(is_lead_time, F.expm1(F.avg("signal"))).otherwise(F.avg(level))
    segments = (
        split_at_change_points(
            lead_times.unionByName(deploys), keys, "week_start", "signal"
        )
        .groupBy(*keys, F.col("segment").alias("change_date"))
        .agg(
            mean_level.alias("level"),
            F.count("*").alias("weeks"),
            F.max("score").alias("score"),
        )
    )
    window = Window.partitionBy(*keys).orderBy("change_date")
    return segments.select(
        *keys,
        "change_date",
        F.lag(level).over(window).alias("level_before"),
        level.alias("level_after"),
        F.lag("weeks").over(window).alias("weeks_before"),
        F.col("weeks").alias("weeks_after"),
        "score",
    ).filter(F.col("change_date").isNotNull())


def _filter_observed_weeks(
    weekly_metrics: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """Return the fully imported weeks from each team's first merge to its last."""
    imported_weeks = (
        pull_requests.groupBy(pr.merge_period("week"))
        .agg(F.count_distinct(pr.merge_day()).alias("days"))
        .filter(F.col("days") >= MIN_IMPORTED_DAYS)
    )
    first_week = F.min("week_start")
    last_week = F.max("week_start")
    week_spine = weekly_metrics.groupBy(TEAM).agg(
        F.explode(F.sequence(first_week, last_week, F.expr("INTERVAL 7 DAYS"))).alias(
            "week_start"
        )
    )
    return lookup_join(
        week_spine, checkpoint(imported_weeks), ["week_start"], "left_semi"
    )


def split_at_change_points(
    df: DataFrame, keys: Sequence[str], time_col: str, signal_col: str
) -> DataFrame:
    """Run binary segmentation on all series at once. `df` must have a positive `min_noise` column.

    Adds `segment`, the start time of the row's segment, and the `score` of that change point; both
    are null in a series' first segment. Each iteration splits segments at their most significant
    mean shift, and the next iteration processes only the segments that were split.
    """
    # Estimate noise variance from first differences, which level shifts barely affect.
    diff = F.col(signal_col) - F.lag(signal_col).over(
        Window.partitionBy(*keys).orderBy(time_col)
    )
    noise_variance = F.avg(F.col("_step") ** 2 / 2).over(Window.partitionBy(*keys))
    df = df.withColumn("_step", diff).withColumns(
        {
            "_noise": F.greatest(noise_variance, "min_noise"),
            "segment": F.lit(None).cast(df.schema[time_col].dataType),
            "score": F.lit(None).cast("double"),
        }
    )
    final_segments = []
    while not final_segments or not df.isEmpty():
        split_df = checkpoint(_split_segments(df, keys, time_col, signal_col))
        final_segments.append(split_df.filter(F.col("_cut").isNull()))
        df = split_df.filter(F.col("_cut").isNotNull())
    return union_all(*final_segments).drop("_step", "_noise", "_cut")


def _split_segments(
    df: DataFrame, keys: Sequence[str], time_col: str, signal_col: str
) -> DataFrame:
    """Split each segment at its highest-scoring change point, if any, and record it in `_cut`."""
    window = Window.partitionBy(*keys, "segment").orderBy(time_col)
    left_window = window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    n_total = F.count("*").over(full_window)
    n_left = F.count("*").over(left_window)
    mean_diff = F.avg(signal_col).over(left_window) - F.avg(signal_col).over(
        full_window
    )
    score = F.abs(mean_diff) * F.sqrt(
        n_left * n_total / (n_total - n_left) / F.col("_noise")
    )
    is_significant = (F.least(n_left, n_total - n_left) >= MIN_WEEKS) & (
        score >= MIN_SCORE
    )
    candidate = F.when(
        is_significant, F.struct(score.alias("score"), F.col(time_col).alias("segment"))
    )

    in_new_segment = F.col(time_col) >= F.col("_cut.segment")
    updated_cols = {
        name: F.when(in_new_segment, F.col("_cut")[name]).otherwise(F.col(name))
        for name in ("segment", "score")
    }
    best_splits = df.withColumn("_cut", candidate).withColumn(
        "_cut", F.max("_cut").over(full_window)
    )
    return best_splits.withColumns(updated_cols)
