"""Release classification, release cadence, and attribution of changes to releases."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import (
    hours_between,
    seconds_to_hours,
    seconds_between,
)
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.asof import with_next_event, with_previous_timestamp
from shipmeter.operators.graphs import find_terminal_nodes
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import filter_releases, with_merge_date
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.trailing import (
    DATE,
    DAY,
    LONG_LOOKBACK_DAYS,
    explode_trailing_windows,
)
from shipmeter.operators.versions import union_all
from shipmeter.periods import utc_today
from shipmeter.schemas import REPOSITORY
from shipmeter.session import checkpoint


def classify_releases(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Flag releases and the criteria they match. A near miss fails only on case or leading spaces."""
    return pull_requests.select(
        "id",
        "title",
        rule.on_trunk().alias("on_trunk"),
        rule.by_title().alias("by_title"),
        rule.by_label().alias("by_label"),
        rule.matches().alias("is_release"),
        (~rule.matches() & rule.matches_loosely()).alias("near_miss"),
    )


def deploy_window_members(
    pull_requests: DataFrame,
    today: date | None = None,
    lookback_days: int = LONG_LOOKBACK_DAYS,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the releases in the trailing window of each date in the deploy series."""
    releases = with_merge_date(filter_releases(pull_requests, rule), DAY)
    return explode_trailing_windows(
        releases, lookback_days, today or utc_today()
    ).select(
        DATE,
        "id",
        pr.repository(),
        F.col(DAY).alias("merged_at_trunc"),
        F.datediff(DATE, DAY).alias("age_days"),
    )


def release_intervals(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Compute the median and maximum gap between distinct release timestamps per repository."""
    release_times = checkpoint(_releases(pull_requests, rule).distinct())
    gaps = with_previous_timestamp(
        release_times, [REPOSITORY], "mergedAt", "previous"
    ).withColumn("seconds", seconds_between("previous", "mergedAt"))
    stats = Stats("release_count", {"gap_hours_median": 0.5, "gap_hours_max": 1})
    release_bounds = release_times.groupBy(REPOSITORY).agg(
        F.min("mergedAt").alias("first_release_at"),
        F.max("mergedAt").alias("last_release_at"),
    )
    return (
        group_stats(gaps, [REPOSITORY], "seconds", stats)
        .withColumns(seconds_to_hours(*stats.quantiles))
        .join(release_bounds, REPOSITORY)
        .select(
            REPOSITORY,
            stats.count,
            "first_release_at",
            "last_release_at",
            *stats.quantiles,
        )
    )


def commit_to_release_time(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Match each human-authored change to its repository's next release, with the elapsed hours."""
    changes = pull_requests.filter(pr.is_human() & ~rule.matches()).select(
        "id", pr.repository(), "mergedAt", "firstCommittedAt"
    )
    releases = _releases(pull_requests, rule, "id")
    released_at = F.col("release.mergedAt")
    return with_next_event(
        changes, releases, [REPOSITORY], "mergedAt", "release"
    ).select(
        "id",
        "mergedAt",
        F.col("release.id").alias("release_id"),
        released_at.alias("released_at"),
        hours_between("mergedAt", released_at).alias("wait_hours"),
        hours_between("firstCommittedAt", released_at).alias("commit_to_release_hours"),
    )


def release_contents(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Count each release's changes, lines and authors since the repository's previous release."""
    releases = _releases(pull_requests, rule)
    changes = pull_requests.filter(~rule.matches()).select(
        pr.repository(), "mergedAt", pr.changed_lines().alias("lines"), "author.login"
    )
    released_changes = (
        with_next_event(changes, releases, [REPOSITORY], "mergedAt", "release")
        .filter(F.col("release").isNotNull())
        .withColumn("mergedAt", F.col("release.mergedAt"))
    )
    return (
        union_all(released_changes, releases.withColumn("lines", F.lit(0)))
        .groupBy(REPOSITORY, F.col("mergedAt").alias("released_at"))
        .agg(
            F.count("release").alias("change_count"),
            F.sum("lines").alias("changed_lines"),
            F.count_distinct("login").alias("author_count"),
        )
    )


def _releases(
    pull_requests: DataFrame, rule: ReleaseRule, *extra_cols: str
) -> DataFrame:
    return filter_releases(pull_requests, rule).select(
        pr.repository(), "mergedAt", *extra_cols
    )


def branch_chain_to_trunk(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Find when each change reached a trunk branch and how many additional merges it took.

    A merge into a non-trunk branch is linked to the next merge of that branch in the same
    repository. If the chain never reaches trunk, `trunk_id` and `reached_trunk_at` are null.
    """
    merges = pull_requests.select(
        pr.repository(), "mergedAt", "id", "baseRefName", "headRefName"
    )
    next_merges = checkpoint(_next_merges(merges, rule))

    # Few merges have incoming edges, so traverse the graph from those nodes only.
    edges = next_merges.filter(F.col("next").isNotNull())
    target_nodes = edges.select(F.col("next").alias("node")).distinct()
    terminals = find_terminal_nodes(
        edges.distinct().join(target_nodes, "node", "left_semi")
    )
    chains = lookup_join(
        next_merges, terminals.withColumnRenamed("node", "next"), ["next"], "left"
    ).select(
        "node",
        F.coalesce("end", "next", "node").alias("end"),
        F.when(F.col("next").isNotNull(), F.coalesce("hops", F.lit(0)) + 1).alias(
            "hops"
        ),
    )
    trunk_merges = merges.filter(rule.on_trunk()).select(
        _merge_key().alias("node"), _merge_key().alias("end")
    )
    reached_trunk = rule.on_trunk("end.baseRefName")
    return union_all(chains, trunk_merges).select(
        "node.id",
        "node.mergedAt",
        F.coalesce("hops", F.lit(0)).alias("hops"),
        F.when(reached_trunk, F.col("end.id")).alias("trunk_id"),
        F.when(reached_trunk, F.col("end.mergedAt")).alias("reached_trunk_at"),
    )


def _next_merges(merges: DataFrame, rule: ReleaseRule) -> DataFrame:
    """Pair each non-trunk merge (`node`) with the next merge of its base branch (`next`)."""
    join_keys = [REPOSITORY, "branch"]
    non_trunk = merges.filter(~rule.on_trunk()).drop("headRefName")
    non_trunk = non_trunk.withColumn("branch", F.col("baseRefName"))
    base_branches = checkpoint(non_trunk.select(join_keys).distinct())
    merges_by_head = merges.withColumnRenamed("headRefName", "branch")
    candidates = lookup_join(merges_by_head, base_branches, join_keys, "left_semi")
    return with_next_event(
        non_trunk, candidates, join_keys, "mergedAt", "by", strictly_later=True
    ).select(
        _merge_key().alias("node"),
        F.when(F.col("by").isNotNull(), _merge_key("by.")).alias("next"),
    )


def _merge_key(prefix: str = "") -> Column:
    """Build a composite key including the columns that determine the next merge, as ids can repeat."""
    return F.struct(
        REPOSITORY, *(prefix + name for name in ("mergedAt", "id", "baseRefName"))
    )
