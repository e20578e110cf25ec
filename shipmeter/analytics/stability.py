"""Change failure rate and time to fix: the stability metrics that complement deploy frequency."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import (
    SECONDS_PER_HOUR,
    seconds_to_hours,
    seconds_between,
)
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.asof import with_next_event
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint


@dataclass(frozen=True)
class FixRule:
    """Criteria for identifying a fix, and the time window for attributing it to a release."""

    title_prefix: str = "Revert "
    label: str = "hotfix"
    within_hours: int = 48

    def matches(self) -> Column:
        """Return a non-null boolean column indicating whether the row is a fix."""
        has_label = F.array_contains("labelNames", self.label).eqNullSafe(True)
        return F.col("title").startswith(self.title_prefix) | has_label


DEFAULT_FIXES = FixRule()


def change_failure_rate_by_team(
    pull_requests: DataFrame,
    owners: DataFrame,
    rule: ReleaseRule = DEFAULT_RULE,
    fix_rule: FixRule = DEFAULT_FIXES,
) -> DataFrame:
    """Compute the monthly release count, failure rate and median hours to fix per team.

    A release counts as failed if a fix is merged into a trunk branch of the same repository within
    `fix_rule.within_hours` and no later than the next release. Fixes on other branches are ignored
    because they do not affect deployed code. Simultaneous releases count once.
    """
    is_fix = fix_rule.matches() & rule.on_trunk()
    events = checkpoint(
        pull_requests.filter(rule.matches() | is_fix)
        .groupBy(pr.repository(), "mergedAt")
        .agg(
            F.bool_or(rule.matches()).alias("released"),
            F.bool_or(is_fix).alias("fixed"),
        )
    )
    releases = with_next_event(
        events.filter("released"),
        events,
        [REPOSITORY],
        "mergedAt",
        "then",
        strictly_later=True,
    )
    gap_seconds = seconds_between("mergedAt", "then.mergedAt")
    is_failure = F.col("then.fixed") & (
        gap_seconds <= fix_rule.within_hours * SECONDS_PER_HOUR
    )
    outcomes = releases.select(
        REPOSITORY,
        pr.merge_period("month"),
        F.when(is_failure, gap_seconds).alias("seconds"),
        F.when(is_failure, 1).otherwise(0).alias("failed_count"),
    )
    stats = Stats("deploy_count", {"hours_to_fix_median": 0.5}, ["failed_count"])
    team_outcomes = attribute_to_teams(outcomes, owners)
    return (
        group_stats(team_outcomes, [TEAM, "month_start"], "seconds", stats)
        .withColumns(seconds_to_hours(*stats.quantiles))
        .withColumn("failure_rate", F.col("failed_count") / F.col("deploy_count"))
    )
