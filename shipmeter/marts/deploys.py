"""Deploy frequency: trailing totals of the pull requests that the release rule picks out.

Releases by bots count. The series run up to `today`, by default the current UTC date, so that a
team that stops releasing sees its count fall.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import seconds_to_hours
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.pull_requests import filter_releases
from shipmeter.operators.quantiles import Stats
from shipmeter.operators.teams import Owners, attribute_to_teams
from shipmeter.operators.trailing import DAY, LONG_LOOKBACK_DAYS, rolling_stats
from shipmeter.periods import utc_today
from shipmeter.schemas import TEAM
from shipmeter.session import checkpoint


def deploy_count(
    pull_requests: DataFrame,
    today: date | None = None,
    lookback: int = LONG_LOOKBACK_DAYS,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Return the organisation's daily rolling release count and median lead time."""
    return build_deploy_history(prepare_releases(pull_requests, rule), today, lookback)


def deploy_count_by_team_name(
    pull_requests: DataFrame,
    owners: Owners,
    today: date | None = None,
    lookback: int = LONG_LOOKBACK_DAYS,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each team's daily rolling release count and median lead time in whole hours."""
    return build_team_deploy_history(
        prepare_releases(pull_requests, rule), owners, today, lookback
    )


def prepare_releases(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Select releases for the deploy marts, checkpointed so titles and labels are read once."""
    return checkpoint(
        filter_releases(pull_requests, rule).select(
            pr.repository(),
            pr.merge_day().alias(DAY),
            pr.lead_seconds().alias("seconds"),
            pr.lead_hours().alias("hours"),
        )
    )


def build_deploy_history(
    releases: DataFrame, today: date | None = None, lookback: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Build `deploy_count` from the output of `prepare_releases`."""
    stats = Stats("deploy_count", {"time_to_deploy_hour_median": 0.5})
    series = rolling_stats(
        releases, [], "seconds", {lookback: stats}, today or utc_today()
    )
    return series.withColumns(seconds_to_hours(*stats.quantiles))


def build_team_deploy_history(
    releases: DataFrame,
    owners: Owners,
    today: date | None = None,
    lookback: int = LONG_LOOKBACK_DAYS,
) -> DataFrame:
    """`deploy_count_by_team_name` from `timed_releases`. Charts know the median by two names."""
    windows = {lookback: Stats("deploy_count", {"process_time_hours_median": 0.5})}
    team_releases = attribute_to_teams(releases, owners)
    series = rolling_stats(
        team_releases, [TEAM], "hours", windows, today or utc_today()
    )
    return series.withColumn(
        "time_to_merge_hours_median", F.col("process_time_hours_median")
    )
