"""Team-level metrics for merges, deploys, reviews and open pull requests."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import utc_date
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.calendars import date_bounds, date_spine
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import exclude_bots, filter_releases
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.ranking import with_rank
from shipmeter.operators.spans import (
    FIRST_DATE,
    LAST_DATE,
    daily_totals,
    distinct_window_spans,
    window_spans,
)
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.operators.trailing import DATE, DAY, LONG_LOOKBACK_DAYS, rolling_stats
from shipmeter.operators.versions import union_all
from shipmeter.periods import utc_today
from shipmeter.schemas import TEAM
from shipmeter.session import checkpoint


def _indicator(condition: Column) -> Column:
    return F.when(condition, 1).otherwise(0)


def team_monthly_scorecard(
    pull_requests: DataFrame, owners: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Compute monthly throughput, median lead time and deploy count per team.

    The median is also compared with the previous calendar month's and ranked across teams.
    """
    facts = pull_requests.select(
        pr.repository(),
        pr.merge_period("month"),
        F.when(pr.is_human(), pr.lead_hours()).alias("hours"),
        _indicator(pr.is_human()).alias("pr_count"),
        _indicator(rule.matches()).alias("deploy_count"),
    )
    stats = Stats("rows", {"hours_median": 0.5}, ["pr_count", "deploy_count"])
    monthly_stats = group_stats(
        attribute_to_teams(facts, owners), [TEAM, "month_start"], "hours", stats
    )

    team_window = Window.partitionBy(TEAM).orderBy("month_start")
    is_consecutive = F.lag("month_start").over(team_window) == F.add_months(
        "month_start", -1
    )
    hours_change = F.when(
        is_consecutive, F.col("hours_median") - F.lag("hours_median").over(team_window)
    )
    scorecard = monthly_stats.select(
        TEAM,
        "month_start",
        "pr_count",
        "hours_median",
        "deploy_count",
        hours_change.alias("hours_change"),
    )
    return with_rank(
        checkpoint(scorecard), ["month_start"], "hours_median", "speed_rank"
    )


def change_size_history_by_team(
    pull_requests: DataFrame, owners: DataFrame, lookback_days: int = LONG_LOOKBACK_DAYS
) -> DataFrame:
    """Compute trailing code churn, median change size and share of unreviewed merges per team."""
    review_count = F.col("reviews.totalCount")
    facts = exclude_bots(pull_requests).select(
        pr.repository(),
        pr.merge_day().alias(DAY),
        pr.changed_lines().alias("lines"),
        "additions",
        "deletions",
        _indicator(review_count == 0).alias("unreviewed"),
        _indicator(review_count.isNotNull()).alias("known"),
    )
    sum_cols = ["additions", "deletions", "unreviewed", "known"]
    windows = {lookback_days: Stats("pr_count", {"lines_median": 0.5}, sum_cols)}
    return rolling_stats(
        attribute_to_teams(facts, owners), [TEAM], "lines", windows
    ).select(
        DATE,
        TEAM,
        "pr_count",
        "additions",
        "deletions",
        "lines_median",
        F.try_divide("unreviewed", "known").alias("unreviewed_share"),
    )


def deploys_per_developer_history(
    pull_requests: DataFrame,
    owners: DataFrame,
    today: date | None = None,
    lookback_days: int = LONG_LOOKBACK_DAYS,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Compute each team's trailing deploys per active developer, to normalise for team size."""
    today = today or utc_today()
    facts = pull_requests.select(
        pr.repository(),
        pr.merge_day().alias(DAY),
        F.when(pr.is_human(), F.col("author.login")).alias("developer"),
        rule.matches().alias("is_release"),
    )
    daily_activity = checkpoint(
        attribute_to_teams(facts, owners)
        .groupBy(TEAM, "developer", DAY)
        .agg(F.count_if("is_release").alias("deploy_count"))
    )
    active_spans = distinct_window_spans(
        daily_activity, [TEAM], "developer", lookback_days, today
    )
    spans = union_all(
        window_spans(daily_activity, lookback_days, today),
        active_spans.withColumn("active_developers", F.lit(1)),
    )
    return daily_totals(
        spans, [TEAM], ["active_developers", "deploy_count"]
    ).withColumn(
        "deploys_per_developer", F.try_divide("deploy_count", "active_developers")
    )


def open_work_history(pull_requests: DataFrame, owners: DataFrame) -> DataFrame:
    """Each team's pull requests that were open at the end of each day, and their age in days."""
    facts = exclude_bots(pull_requests).select(
        pr.repository(),
        utc_date("createdAt").alias(FIRST_DATE),
        F.date_sub(pr.merge_day(), 1).alias(LAST_DATE),
    )
    open_spans = checkpoint(
        attribute_to_teams(facts.filter(F.col(FIRST_DATE) <= F.col(LAST_DATE)), owners)
        .groupBy(TEAM, FIRST_DATE, LAST_DATE)
        .agg(
            F.count("*").alias("open_count"),
            F.sum(F.unix_date(FIRST_DATE)).alias("opened_sum"),
        )
    )
    spans = union_all(open_spans, _oldest_open_intervals(open_spans))
    epoch_day = F.unix_date(DATE)
    open_count = F.col("open_count")
    return daily_totals(
        spans, [TEAM], ["open_count", "opened_sum", "oldest_opened"]
    ).select(
        DATE,
        TEAM,
        "open_count",
        ((epoch_day * open_count - F.col("opened_sum")) / open_count).alias(
            "mean_age_days"
        ),
        (epoch_day - F.col("oldest_opened")).alias("max_age_days"),
    )


def _oldest_open_intervals(open_spans: DataFrame) -> DataFrame:
    """Return the span in which each creation date is the oldest among a team's open pull requests.

    A span starts only once all earlier pull requests are merged. The spans therefore do not
    overlap, so the maximum age can be computed with a sum.
    """
    preceding_rows = (
        Window.partitionBy(TEAM)
        .orderBy(FIRST_DATE)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        open_spans.groupBy(TEAM, FIRST_DATE)
        .agg(F.max(LAST_DATE).alias(LAST_DATE))
        .withColumn("oldest_opened", F.unix_date(FIRST_DATE))
        .withColumn(
            FIRST_DATE,
            F.greatest(
                FIRST_DATE, F.date_add(F.max(LAST_DATE).over(preceding_rows), 1)
            ),
        )
    )


def team_deploy_calendar(
    pull_requests: DataFrame,
    owners: DataFrame,
    today: date | None = None,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Return daily deploys and days since the last deploy, from each team's first release to today.

    Unlike the deploy mart, which omits empty windows, this calendar includes periods without
    deploys. A date with no merges in any repository is marked as not `imported` and excluded from
    `imported_days_since_deploy`, so that missing data is not mistaken for a gap in deploys.
    """
    releases = filter_releases(pull_requests, rule).select(
        pr.repository(), pr.merge_day().alias(DAY)
    )
    daily_releases = checkpoint(
        attribute_to_teams(releases, owners)
        .groupBy(TEAM, DAY)
        .agg(F.count("*").alias("releases"))
    )
    calendar = date_spine(date_bounds(daily_releases, [TEAM], today or utc_today()))
    imported_dates = pull_requests.select(
        pr.merge_day().alias(DATE), F.lit(True).alias("imported")
    )
    team_window = Window.partitionBy(TEAM).orderBy(DATE)
    enriched_calendar = (
        lookup_join(calendar, checkpoint(imported_dates.distinct()), [DATE], "left")
        .join(daily_releases.withColumn(DATE, F.col(DAY)), [TEAM, DATE], "left")
        .withColumn("imported_so_far", F.count("imported").over(team_window))
    )
    count_at_last_release = F.max(
        F.when(F.col("releases") > 0, F.col("imported_so_far"))
    ).over(team_window)
    return enriched_calendar.select(
        DATE,
        TEAM,
        F.coalesce("releases", F.lit(0)).alias("deploy_count"),
        F.datediff(DATE, F.max(DAY).over(team_window)).alias("days_since_deploy"),
        F.col("imported").isNotNull().alias("imported"),
        (F.col("imported_so_far") - count_at_last_release).alias(
            "imported_days_since_deploy"
        ),
    )
