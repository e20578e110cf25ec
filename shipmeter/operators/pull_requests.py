"""Filters and derived columns for the pull request table."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame

from shipmeter.functions import pull_request as pr
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.periods import Period


def exclude_bots(pull_requests: DataFrame) -> DataFrame:
    """Return pull requests whose author is known and is not a bot."""
    return pull_requests.filter(pr.is_human())


def filter_releases(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Return pull requests that count as deploys, regardless of author."""
    return pull_requests.filter(rule.matches())


def filter_merged_between(
    pull_requests: DataFrame, period: Period, organisation: str | None = None
) -> DataFrame:
    """Return pull requests merged in `period`, optionally limited to one organisation."""
    return pull_requests.filter(
        period.contains("mergedAt") & pr.in_organisation(organisation)
    )


def with_lead_time(
    pull_requests: DataFrame, unit: Literal["second", "hour"], output_col: str
) -> DataFrame:
    """Add the lead time in whole seconds or hours as `output_col`."""
    lead_time_fn = {"second": pr.lead_seconds, "hour": pr.lead_hours}[unit]
    return pull_requests.withColumn(output_col, lead_time_fn())


def with_merge_date(
    pull_requests: DataFrame, output_col: str = "merged_at_trunc"
) -> DataFrame:
    """Add the UTC merge date as `output_col`."""
    return pull_requests.withColumn(output_col, pr.merge_day())
