"""Contributor reports. Bots and deleted accounts are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.ranking import top_n_per_group
from shipmeter.operators.teams import attribute_to_teams, get_ownership_pairs
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint


def _filter_human_authored(pull_requests: DataFrame) -> DataFrame:
    human_authored = pull_requests.filter(
        pr.is_human() & F.col("author.login").isNotNull()
    )
    return human_authored.withColumn("login", F.col("author.login"))


def _count_merges_per_author(pull_requests: DataFrame) -> DataFrame:
    by_author = _filter_human_authored(pull_requests).groupBy(pr.repository(), "login")
    return by_author.agg(F.count("*").alias("merges"))


def contributor_concentration(pull_requests: DataFrame) -> DataFrame:
    """Return each repository's top author share and the fewest authors covering half its merges.

    Authors are grouped by merge count, so the sort stays small even for very large repositories.
    """
    histogram = (
        _count_merges_per_author(pull_requests).groupBy(REPOSITORY, "merges").count()
    )
    by_merges_desc = Window.partitionBy(REPOSITORY).orderBy(F.desc("merges"))
    full_window = by_merges_desc.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    merges = F.col("merges") * F.col("count")
    shortfall = F.sum(merges).over(full_window) / 2 - (
        F.sum(merges).over(by_merges_desc) - merges
    )
    authors_needed = F.greatest(
        F.lit(0), F.least("count", F.ceil(shortfall / F.col("merges")))
    )
    return (
        histogram.withColumn("needed", authors_needed)
        .groupBy(REPOSITORY)
        .agg(
            F.sum(merges).alias("pr_count"),
            F.sum("count").alias("author_count"),
            (F.max("merges") / F.sum(merges)).alias("top_author_share"),
            F.sum("needed").alias("authors_for_half"),
        )
    )


def contributor_ramp_up(pull_requests: DataFrame, history_days: int = 60) -> DataFrame:
    """Group contributors into cohorts by first merge month and track their monthly activity.

    Each row has the cohort size, active contributor count, merge count and median lead time.
    Inactive months have zero counts, and months with no imported data are omitted. Contributors
    first seen near the start of the data may have joined much earlier, so a cohort is flagged as
    `newcomers` only if at least `history_days` days with imported merges precede its month.
    """
    merges = _filter_human_authored(pull_requests).select(
        "login", pr.merge_period("month"), pr.lead_hours().alias("hours")
    )
    first_month = F.min("month_start").over(Window.partitionBy("login"))
    author_months = checkpoint(
        merges.select("login", "month_start")
        .distinct()
        .withColumn("cohort_start", first_month)
    )
    merge_days = pull_requests.select(
        pr.merge_period("month"), pr.merge_day()
    ).distinct()
    by_month = Window.orderBy("month_start")
    months = merge_days.groupBy("month_start").count()
    months = months.select(
        F.col("month_start").alias("cohort_start"),
        (F.sum("count").over(by_month) - F.col("count") >= history_days).alias(
            "newcomers"
        ),
        F.collect_list("month_start")
        .over(Window.orderBy(F.desc("month_start")))
        .alias("onward"),
    )
    cohort_spine = (
        author_months.filter(F.col("month_start") == F.col("cohort_start"))
        .groupBy("cohort_start")
        .agg(F.count("*").alias("cohort_size"))
        .join(months, "cohort_start")
        .withColumn("month_start", F.explode("onward"))
        .drop("onward")
    )
    keys = ["cohort_start", "month_start"]
    active_counts = author_months.groupBy(*keys).agg(
        F.count("*").alias("active_developers")
    )
    cohort_merges = lookup_join(merges, author_months, ["login", "month_start"])
    stats = group_stats(
        cohort_merges, keys, "hours", Stats("pr_count", {"hours_median": 0.5})
    )
    cohort_activity = cohort_spine.join(active_counts, keys, "left").join(
        stats, keys, "left"
    )
    return cohort_activity.fillna(0, ["active_developers", "pr_count"])


def suggest_repository_owners(pull_requests: DataFrame, teams: DataFrame) -> DataFrame:
    """Suggest an owner for each unowned repository: the team whose members have the most merges.

    Each author is assigned to the team in whose repositories they have the most merges. Ties are
    broken by team name, ascending. The team is null if none of the repository's authors has one.
    """
    counts = checkpoint(_count_merges_per_author(pull_requests))
    pairs = checkpoint(get_ownership_pairs(teams))
    author_teams = checkpoint(
        _top_team_by_merges(attribute_to_teams(counts, pairs), "login").drop("merges")
    )
    unowned = lookup_join(
        counts, pairs.select(REPOSITORY).distinct(), [REPOSITORY], "left_anti"
    )
    suggestions = _top_team_by_merges(
        lookup_join(unowned, author_teams, ["login"]), REPOSITORY
    )
    totals = unowned.groupBy(REPOSITORY).agg(F.sum("merges").alias("pr_count"))
    return totals.join(suggestions, REPOSITORY, "left").select(
        REPOSITORY,
        "pr_count",
        TEAM,
        (F.col("merges") / F.col("pr_count")).alias("team_share"),
    )


def _top_team_by_merges(merge_counts: DataFrame, key: str) -> DataFrame:
    per_team = merge_counts.groupBy(key, TEAM).agg(F.sum("merges").alias("merges"))
    return top_n_per_group(
        per_team, [key], [F.desc("merges"), F.asc(TEAM)], 1, "place"
    ).drop("place")
