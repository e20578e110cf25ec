"""Lead time, from first commit to merge, of pull requests that were not written by bots.

The organisation's series takes its median over whole seconds. Team and repository series cut each
pull request to whole hours first, so the two can differ slightly on the same pull requests.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import seconds_to_hours
from shipmeter.operators.pull_requests import (
    exclude_bots,
    with_lead_time,
    with_merge_date,
)
from shipmeter.operators.quantiles import Stats, as_unit_counts
from shipmeter.operators.teams import Owners, attribute_to_teams
from shipmeter.operators.trailing import (
    DAY,
    LONG_LOOKBACK_DAYS,
    SHORT_LOOKBACK_DAYS,
    rolling_stats,
    rolling_stats_from_counts,
)
from shipmeter.schemas import TEAM


def process_time_history(
    pull_requests: DataFrame, lookback: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Return the organisation's daily rolling count and median lead time up to the latest merge."""
    return build_lead_time_history(get_lead_time_counts(pull_requests), lookback)


def get_lead_time_counts(pull_requests: DataFrame) -> DataFrame:
    """Return each non-bot pull request's merge `day` and lead time in seconds, as value counts."""
    facts = exclude_bots(pull_requests).select(
        pr.merge_day().alias(DAY), pr.lead_seconds().alias("seconds")
    )
    return as_unit_counts(facts, [DAY], "seconds")


def build_lead_time_history(
    counts: DataFrame, lookback: int = LONG_LOOKBACK_DAYS, end: date | None = None
) -> DataFrame:
    """`process_time_history` from `lead_times`, whether added up or not."""
    stats = Stats("pr_count", {"process_time_hour_median": 0.5})
    series = rolling_stats_from_counts(counts, [], {lookback: stats}, end)
    return series.withColumns(seconds_to_hours(*stats.quantiles))


def process_time_by_team_name(pull_requests: DataFrame, owners: Owners) -> DataFrame:
    """Return one row per non-bot pull request and owning team, with lead time in whole hours."""
    facts = with_lead_time(exclude_bots(pull_requests), "hour", "process_time_hour")
    team_facts = attribute_to_teams(facts.select("*", pr.repository()), owners)
    return team_facts.select(TEAM, "process_time_hour", pull_requests["*"])


def process_time_history_by_team_name(
    pull_requests: DataFrame,
    owners: Owners,
    lookback: int = LONG_LOOKBACK_DAYS,
    short_lookback: int = SHORT_LOOKBACK_DAYS,
) -> DataFrame:
    """Return each team's daily count and lead-time quartiles over a long and a short window.

    A team has no row on a date whose short window is empty, even if the long window has data.
    """
    facts = pull_requests.select("author", "repository", "firstCommittedAt", "mergedAt")
    return build_team_lead_time_history(
        process_time_by_team_name(facts, owners), lookback, short_lookback
    )


def build_team_lead_time_history(
    detail: DataFrame,
    lookback: int = LONG_LOOKBACK_DAYS,
    short_lookback: int = SHORT_LOOKBACK_DAYS,
    end: date | None = None,
) -> DataFrame:
    """`process_time_history_by_team_name` from the rows of `process_time_by_team_name`."""
    if short_lookback >= lookback:
        raise ValueError(
            f"the short lookback ({short_lookback}) must be below the long one ({lookback})"
        )
    facts = with_merge_date(detail, DAY)
    windows = {
        lookback: _quartile_stats(""),
        short_lookback: _quartile_stats(f"_{short_lookback}d"),
    }
    return rolling_stats(facts, [TEAM], "process_time_hour", windows, end)


def _quartile_stats(suffix: str) -> Stats:
    name = f"time_to_merge_hours{suffix}"
    quantiles = {
        f"{name}_median": 0.5,
        f"{name}_25pctile": 0.25,
        f"{name}_75pctile": 0.75,
    }
    return Stats(f"pr_count{suffix}", quantiles)


def process_time_history_by(
    pull_requests: DataFrame,
    keys: Mapping[str, Column],
    quantiles: Mapping[str, float],
    lookback: int = LONG_LOOKBACK_DAYS,
) -> DataFrame:
    """Return the daily rolling count and `quantiles` of whole-hour lead times by `keys`."""
    facts = exclude_bots(pull_requests).select(
        *(key.alias(name) for name, key in keys.items()),
        pr.merge_day().alias(DAY),
        pr.lead_hours().alias("hours"),
    )
    return rolling_stats(
        facts, list(keys), "hours", {lookback: Stats("pr_count", quantiles)}
    )
