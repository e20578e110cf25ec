"""Lead time taken apart: by scope, stage, size and label, down to single pull requests.

Bots are left out. Counts include rows without a lead time; quantiles are exact and skip them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import seconds_to_hours, seconds_between
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import exclude_bots
from shipmeter.operators.quantiles import (
    Stats,
    group_stats,
    group_stats_from_counts,
    value_counts,
    with_group_stats,
)
from shipmeter.operators.ranking import top_n_per_group
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.operators.trailing import DATE, DAY, LONG_LOOKBACK_DAYS, rolling_stats
from shipmeter.schemas import TEAM
from shipmeter.session import checkpoint

QUARTILES = Stats(
    "pr_count", {"hours_25pctile": 0.25, "hours_median": 0.5, "hours_75pctile": 0.75}
)
WAITING_SHARE_QUARTILES = Stats(
    "pr_count", {"share_25pctile": 0.25, "share_median": 0.5, "share_75pctile": 0.75}
)

# Outliers are more than this many interquartile ranges above the upper quartile (Tukey's fence).
OUTLIER_IQR_MULTIPLIER = 1.5


def lead_time_rollup(pull_requests: DataFrame) -> DataFrame:
    """Compute quarterly lead time overall, per repository owner and per repository."""
    name = F.col("repository.nameWithOwner")
    scopes = {
        "all": F.lit("all"),
        "owner": F.substring_index(name, "/", 1),
        "repository": name,
    }
    scope_map = F.map_from_arrays(F.lit(list(scopes)), F.array(*scopes.values()))
    facts = exclude_bots(pull_requests).select(
        pr.merge_period("quarter"),
        F.explode(scope_map).alias("scope", "scope_name"),
        pr.lead_seconds().alias("seconds"),
    )
    stats = Stats("pr_count", {"hours_median": 0.5, "hours_90pctile": 0.9})
    keys = ["quarter_start", "scope", "scope_name"]
    groups = group_stats(facts, keys, "seconds", stats, reread=True)
    return groups.withColumns(seconds_to_hours(*stats.quantiles))


def lead_time_by_size_and_reviews(pull_requests: DataFrame) -> DataFrame:
    """Compute lead-time quartiles by lines changed and review count, with `all` subtotals."""
    lines = pr.changed_lines()
    reviews = F.col("reviews.totalCount")
    size_class = (
        F.when(lines < 10, "xs")
        .when(lines < 100, "s")
        .when(lines < 1000, "m")
        .otherwise("l")
    )
    review_class = (
        F.when(reviews.isNull(), "unknown")
        .when(reviews < 1, "none")
        .when(reviews == 1, "one")
        .otherwise("several")
    )
    keys = ["size_class", "review_class"]
    facts = exclude_bots(pull_requests).select(
        size_class, review_class, pr.lead_seconds()
    )
    counts = checkpoint(value_counts(facts.toDF(*keys, "seconds"), keys, "seconds"))
    for key in keys:
        counts = counts.withColumn(key, F.explode(F.array(key, F.lit("all"))))
    groups = group_stats_from_counts(counts, keys, QUARTILES)
    return groups.withColumns(seconds_to_hours(*QUARTILES.quantiles))


def lead_time_by_label(pull_requests: DataFrame) -> DataFrame:
    """Each label's monthly count, share of all the month's pull requests, and median lead time."""
    # Add a null label to every row so that the same scan also produces the monthly totals.
    labels = F.array_union(F.coalesce("labelNames", F.array()), F.array(F.lit(None)))
    facts = exclude_bots(pull_requests).select(
        F.explode(labels).alias("label"),
        pr.merge_period("month"),
        pr.lead_seconds().alias("seconds"),
    )
    stats = Stats("pr_count", {"hours_median": 0.5})
    groups = checkpoint(
        group_stats(facts, ["label", "month_start"], "seconds", stats, reread=True)
    )
    is_total = F.col("label").isNull()
    totals = groups.filter(is_total).select(
        "month_start", F.col("pr_count").alias("total")
    )
    return (
        lookup_join(groups.filter(~is_total), totals, ["month_start"])
        .withColumn("month_share", F.col("pr_count") / F.col("total"))
        .withColumns(seconds_to_hours("hours_median"))
        .select("label", "month_start", "pr_count", "month_share", "hours_median")
    )


def lead_time_stages_by_team(pull_requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute each team's monthly median time before and after opening, to locate bottlenecks.

    `rewritten_count` counts pull requests whose first commit is dated after they were opened (for
    example, after a rebase), which makes their coding time negative.
    """
    facts = exclude_bots(pull_requests).select(
        pr.repository(),
        pr.merge_period("month"),
        seconds_between("firstCommittedAt", "createdAt").alias("coding"),
        seconds_between("createdAt", "mergedAt").alias("open"),
        F.when(F.col("firstCommittedAt") > F.col("createdAt"), 1)
        .otherwise(0)
        .alias("rewritten"),
    )
    stages = attribute_to_teams(facts, owners).unpivot(
        [TEAM, "month_start", "rewritten"], ["coding", "open"], "stage", "seconds"
    )
    stats = Stats("rows", {"median": 0.5}, ["rewritten"])
    stage_stats = group_stats(stages, [TEAM, "month_start", "stage"], "seconds", stats)

    def get_median(stage: str) -> Column:
        return F.max(F.when(F.col("stage") == stage, F.col("median")))

    return (
        stage_stats.withColumns(seconds_to_hours("median"))
        .groupBy(TEAM, "month_start")
        .agg(
            F.max("rows").alias("pr_count"),
            get_median("coding").alias("coding_hours_median"),
            get_median("open").alias("open_hours_median"),
            F.max("rewritten").alias("rewritten_count"),
        )
    )


def lead_time_against_team_window(
    pull_requests: DataFrame, owners: DataFrame, lookback: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Join each pull request to its team's rolling quartiles on its merge day and flag outliers."""
    facts = checkpoint(attribute_to_teams(_select_lead_times(pull_requests), owners))
    # The second, single-day window restricts the series to dates on which the team had a merge.
    windows = {lookback: QUARTILES, 0: Stats("merged_that_day")}
    series = rolling_stats(facts, [TEAM], "process_time_hour", windows)
    with_stats = lookup_join(
        facts.withColumnRenamed(DAY, DATE), checkpoint(series), [TEAM, DATE]
    )
    return with_stats.select(
        TEAM, "id", DATE, "process_time_hour", *QUARTILES.columns, _is_slow()
    )


def lead_time_against_merge_day(pull_requests: DataFrame) -> DataFrame:
    """Join each pull request to the overall quartiles for its merge day and flag outliers.

    No ownership data is required, so this also covers repositories absent from the team charts.
    """
    lead_times = _select_lead_times(pull_requests).withColumnRenamed(DAY, DATE)
    with_stats = with_group_stats(lead_times, [DATE], "process_time_hour", QUARTILES)
    return with_stats.select("*", _is_slow())


def _select_lead_times(pull_requests: DataFrame) -> DataFrame:
    return exclude_bots(pull_requests).select(
        "id",
        pr.repository(),
        pr.merge_day().alias(DAY),
        pr.lead_hours().alias("process_time_hour"),
    )


def _is_slow() -> Column:
    q1 = F.col("hours_25pctile")
    q3 = F.col("hours_75pctile")
    is_outlier = F.col("process_time_hour") > q3 + OUTLIER_IQR_MULTIPLIER * (q3 - q1)
    return is_outlier.eqNullSafe(True).alias("is_slow")


def slowest_pull_requests(
    pull_requests: DataFrame, owners: DataFrame, limit: int = 10
) -> DataFrame:
    """Each team's slowest pull requests of each month. An id counts once, at its slowest."""
    lead_times = _select_lead_times(
        pull_requests.filter(F.col("firstCommittedAt").isNotNull())
    )
    deduplicated = (
        attribute_to_teams(lead_times, owners)
        .groupBy(TEAM, F.trunc(DAY, "month").alias("month_start"), "id")
        .agg(F.max("process_time_hour").alias("process_time_hour"))
    )
    sort_order = [F.desc("process_time_hour"), F.asc("id")]
    slowest = top_n_per_group(
        deduplicated, [TEAM, "month_start"], sort_order, limit, "place"
    )
    return slowest.select(TEAM, "month_start", "place", "id", "process_time_hour")


def waiting_share_history(
    pull_requests: DataFrame, lookback: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Measure flow efficiency with daily rolling quartiles of the share of lead time spent open."""
    shares = exclude_bots(pull_requests).select(
        pr.merge_day().alias(DAY), pr.waiting_share().alias("share")
    )
    return rolling_stats(shares, [], "share", {lookback: WAITING_SHARE_QUARTILES})


def waiting_share_by_team(pull_requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Compute quartiles of the share of lead time spent open, per team and month."""
    shares = exclude_bots(pull_requests).select(
        pr.repository(), pr.merge_period("month"), pr.waiting_share().alias("share")
    )
    return group_stats(
        attribute_to_teams(shares, owners),
        [TEAM, "month_start"],
        "share",
        WAITING_SHARE_QUARTILES,
    )
