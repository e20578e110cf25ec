"""Leave-one-out analysis of each repository's influence on its team's lead time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.operators.asof import with_next_event
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import exclude_bots
from shipmeter.operators.quantiles import FREQUENCY, VALUE, value_counts
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint

_TEAM_MONTH = [TEAM, "month_start"]
_KEYS = [*_TEAM_MONTH, REPOSITORY]


def repository_influence_on_lead_time(
    pull_requests: DataFrame, owners: DataFrame
) -> DataFrame:
    """Compute each team's exact monthly median lead time with and without each repository.

    Lead times are in whole hours and are ranked once per team and month. A rank among the other
    repositories is converted to a team rank by adding the number of preceding rows from the
    excluded repository, which avoids replicating the data per repository.
    """
    facts = exclude_bots(pull_requests).select(
        pr.repository(), pr.merge_period("month"), pr.lead_hours().alias("hours")
    )
    repository_counts = value_counts(facts, [REPOSITORY, "month_start"], "hours")
    counts = checkpoint(attribute_to_teams(repository_counts, owners))
    ranking = checkpoint(
        _with_running_total(
            counts.groupBy(*_TEAM_MONTH, VALUE).agg(F.sum(FREQUENCY).alias(FREQUENCY)),
            _TEAM_MONTH,
            "team",
        )
    )
    max_ranks = ranking.dropna(subset=VALUE).select(
        *_TEAM_MONTH, (F.col("team_so_far") - 1).alias("rank"), VALUE
    )
    matched = with_next_event(
        _median_ranks(counts, ranking), max_ranks, _TEAM_MONTH, "rank", "at"
    )

    def get_median(scope: str) -> Column:
        in_scope = (F.col("scope") == scope) & F.col("has_values")
        return F.avg(F.when(in_scope, F.col(f"at.{VALUE}"))).alias(
            f"{scope}_hours_median"
        )

    medians = matched.groupBy(*_KEYS, "pr_count").agg(
        get_median("team"), get_median("others")
    )
    influence = F.col("team_hours_median") - F.col("others_hours_median")
    return medians.withColumn("influence_hours", influence)


def _with_running_total(counts: DataFrame, keys: list[str], scope: str) -> DataFrame:
    """Add the cumulative and total counts of non-null lead times in each group."""
    non_null_count = F.when(F.col(VALUE).isNotNull(), F.col(FREQUENCY)).otherwise(0)
    group_window = Window.partitionBy(*keys)
    return counts.select(
        "*",
        F.sum(non_null_count)
        .over(group_window.orderBy(VALUE))
        .alias(f"{scope}_so_far"),
        F.sum(non_null_count).over(group_window).alias(f"{scope}_size"),
    )


def _median_ranks(counts: DataFrame, ranking: DataFrame) -> DataFrame:
    """Return the team ranks of the two middle values per `scope` (four rows per repository)."""
    # Use a struct join key so that null lead times also match.
    join_key = F.struct(*_TEAM_MONTH, VALUE).alias("place")
    team_totals = ranking.select(join_key, "team_so_far", "team_size")
    with_team_totals = lookup_join(counts.select("*", join_key), team_totals, ["place"])
    others_size = F.col("team_size") - F.col("own_size")
    others_cumulative = F.col("team_so_far") - F.col("own_so_far")

    def build_lookup(scope: str, size: Column, rank: Column) -> Column:
        has_values = (F.max(size) > 0).alias("has_values")
        return F.struct(F.lit(scope).alias("scope"), has_values, rank.alias("rank"))

    lookups = []
    for round_fn in (F.floor, F.ceil):
        others_rank = round_fn((others_size - 1) / 2)
        offset = F.when(
            others_cumulative <= others_rank, F.col("own_so_far")
        ).otherwise(0)
        lookups.append(build_lookup("others", others_size, F.max(others_rank + offset)))
        lookups.append(
            build_lookup(
                "team",
                F.col("team_size"),
                F.max(round_fn((F.col("team_size") - 1) / 2)),
            )
        )
    repositories = (
        _with_running_total(with_team_totals, _KEYS, "own")
        .groupBy(*_KEYS)
        .agg(F.sum(FREQUENCY).alias("pr_count"), F.array(*lookups).alias("asked"))
    )
    return repositories.select(*_KEYS, "pr_count", F.inline("asked"))
