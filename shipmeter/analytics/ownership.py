"""Reports on repository ownership, its history and its effect on the team marts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions import pull_request as pr
from shipmeter.functions.instants import utc_date
from shipmeter.operators.calendars import enumerate_distinct_values
from shipmeter.operators.graphs import connected_components
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.pull_requests import exclude_bots
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.teams import (
    explode_team_repositories,
    get_ownership_pairs,
    get_shown_owners,
)
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint
from shipmeter.sources.listings import Listings


def ownership_coverage(
    pull_requests: DataFrame, teams: DataFrame, shown: DataFrame
) -> DataFrame:
    """Classify each repository as `unowned`, `hidden` from charts, `single` or `shared`."""
    shown_flags = shown.select(TEAM, F.lit(True).alias("is_shown")).distinct()
    owner_counts = (
        lookup_join(get_ownership_pairs(teams), shown_flags, [TEAM], "left")
        .groupBy(REPOSITORY)
        .agg(
            F.count("*").alias("owner_count"),
            F.count("is_shown").alias("shown_owner_count"),
        )
    )
    status = (
        F.when(F.col("owner_count") == 0, "unowned")
        .when(F.col("shown_owner_count") == 0, "hidden")
        .when(F.col("shown_owner_count") == 1, "single")
        .otherwise("shared")
    )
    coverage = _aggregate_repository_activity(pull_requests).join(
        owner_counts, REPOSITORY, "full"
    )
    return coverage.fillna(0).withColumn("status", status)


def _aggregate_repository_activity(pull_requests: DataFrame) -> DataFrame:
    return (
        pull_requests.groupBy(pr.repository())
        .agg(F.count("*").alias("pr_count"), F.max("mergedAt").alias("last_merged_at"))
        .filter(F.col(REPOSITORY).isNotNull())
    )


def team_total_reconciliation(pull_requests: DataFrame, bridge: DataFrame) -> DataFrame:
    """Reconcile the team marts' monthly counts with the organisation total.

    The team total omits rows without a shown owner, and overcounts rows from shared repositories
    and rows that match duplicates in the bridge table.
    """
    monthly = (
        exclude_bots(pull_requests)
        .groupBy(pr.repository(), pr.merge_period("month"))
        .count()
    )
    bridge_counts = bridge.groupBy(REPOSITORY).agg(
        F.count("*").alias("matches"), F.count_distinct(TEAM).alias("owners")
    )
    match_count = F.col("matches")
    owner_count = F.col("owners")

    def weighted_count(weight: Column) -> Column:
        return F.sum(F.col("count") * weight)

    return (
        monthly.join(bridge_counts, REPOSITORY, "left")
        .fillna(0)
        .groupBy("month_start")
        .agg(
            F.sum("count").alias("organisation_count"),
            weighted_count((owner_count == 0).cast("long")).alias("unattributed"),
            weighted_count(F.greatest(owner_count - 1, F.lit(0))).alias("shared_extra"),
            weighted_count(match_count - owner_count).alias("repeat_extra"),
            weighted_count(match_count).alias("team_total"),
        )
    )


def ownership_changes(
    listings: Listings, teams: DataFrame, pull_requests: DataFrame
) -> DataFrame:
    """List repositories each team would gain or lose in the next team import, with PR counts."""
    latest = listings.latest_good()
    latest_teams = listings.teams_at(latest) if latest else teams
    before = get_ownership_pairs(teams).withColumn("before", F.lit(True))
    after = get_ownership_pairs(latest_teams).withColumn("after", F.lit(True))
    change_type = F.when(F.col("before").isNull(), "gained").when(
        F.col("after").isNull(), "lost"
    )
    changes = (
        before.join(after, [TEAM, REPOSITORY], "full")
        .withColumn("change_type", change_type)
        .filter(F.col("change_type").isNotNull())
    )
    enriched = lookup_join(
        changes,
        checkpoint(_aggregate_repository_activity(pull_requests)),
        [REPOSITORY],
        "left",
    )
    return enriched.select(TEAM, REPOSITORY, "change_type", "pr_count").fillna(0)


def ownership_history(listings: Listings) -> DataFrame:
    """Return one row per run of consecutive good listings in which a team owned a repository.

    `valid_from` is the time of the run's first listing. `valid_to` is the time of the first good
    listing after the run, or null if the ownership is still current.
    """
    pairs = get_ownership_pairs(listings.teams_of_good_listings(), "refreshed_at")
    numbered = lookup_join(
        pairs,
        enumerate_distinct_values(listings.good(), "refreshed_at"),
        ["refreshed_at"],
    )
    row_number = F.row_number().over(
        Window.partitionBy(TEAM, REPOSITORY).orderBy("ordinal")
    )
    return (
        numbered.withColumn("run", F.col("ordinal") - row_number)
        .groupBy(TEAM, REPOSITORY, "run")
        .agg(
            F.min("refreshed_at").alias("valid_from"),
            F.max_by("next", "ordinal").alias("valid_to"),
        )
        .drop("run")
    )


def lead_time_by_owner_at_merge(
    pull_requests: DataFrame, listings: Listings, shown: DataFrame
) -> DataFrame:
    """Compute monthly team lead time, attributing each merge by the last good listing before it.

    Unlike the marts, this does not reattribute a repository's history when its owner changes.
    """
    facts = exclude_bots(pull_requests).select(
        pr.repository(),
        "mergedAt",
        pr.merge_period("month"),
        pr.lead_hours().alias("hours"),
    )
    owners = checkpoint(
        get_shown_owners(listings.teams_of_good_listings(), shown, "refreshed_at")
    )
    team_facts = lookup_join(
        _join_listing_as_of_merge(facts, listings), owners, ["refreshed_at", REPOSITORY]
    )
    stats = Stats("pr_count", {"hours_median": 0.5})
    return group_stats(team_facts, [TEAM, "month_start"], "hours", stats)


def _join_listing_as_of_merge(facts: DataFrame, listings: Listings) -> DataFrame:
    """Add the `refreshed_at` in effect at each merge, via an equi-join on each listing's days."""
    valid_to = F.coalesce(
        "next", F.greatest("refreshed_at", facts.agg(F.max("mergedAt")).scalar())
    )
    listing_days = checkpoint(
        enumerate_distinct_values(listings.good(), "refreshed_at")
        .withColumn("until", valid_to)
        .withColumn(
            "day", F.explode(F.sequence(utc_date("refreshed_at"), utc_date("until")))
        )
        .select("day", "refreshed_at", "next")
    )
    merged_at = F.col("mergedAt")
    return (
        lookup_join(facts.withColumn("day", pr.merge_day()), listing_days, ["day"])
        .filter(
            (merged_at >= F.col("refreshed_at"))
            & ~(merged_at >= F.col("next")).eqNullSafe(True)
        )
        .drop("day", "next")
    )


def detect_repository_renames(
    live: DataFrame, staged: DataFrame, teams: DataFrame
) -> DataFrame:
    """Detect repository renames from pull request ids reimported under a different name.

    An old name is `orphaned` if teams list only the new name, leaving its rows unattributed.
    """

    def select_names(df: DataFrame, alias: str) -> DataFrame:
        return df.select(
            "id", F.col("repository.nameWithOwner").alias(alias)
        ).distinct()

    renames = checkpoint(
        lookup_join(
            select_names(live, "old_name"),
            checkpoint(select_names(staged, "new_name")),
            ["id"],
        )
        .filter(F.col("old_name") != F.col("new_name"))
        .groupBy("old_name", "new_name")
        .agg(F.count("*").alias("shared_ids"))
    )
    listed = explode_team_repositories(teams).select(
        REPOSITORY, F.lit(True).alias("listed")
    )
    repositories = checkpoint(
        _aggregate_repository_activity(live)
        .join(listed.distinct(), REPOSITORY, "full")
        .select(REPOSITORY, "listed", "pr_count")
    )
    old = repositories.toDF("old_name", "old_listed", "live_rows")
    new = repositories.drop("pr_count").toDF("new_name", "new_listed")
    enriched = lookup_join(
        lookup_join(renames, old, ["old_name"]), new, ["new_name"], "left"
    )
    is_orphaned = F.col("new_listed").isNotNull() & F.col("old_listed").isNull()
    return enriched.select(*renames.columns, "live_rows", is_orphaned.alias("orphaned"))


def ownership_clusters(teams: DataFrame) -> DataFrame:
    """Cluster teams that are connected, directly or transitively, by shared repositories.

    Each repository's teams are linked only to its first team by name, which yields the same
    connected components as linking every pair. Each cluster is named after its first team.
    """
    pairs = checkpoint(get_ownership_pairs(teams))
    anchors = checkpoint(pairs.groupBy(REPOSITORY).agg(F.min(TEAM).alias("anchor")))
    edges = (
        lookup_join(pairs, anchors, [REPOSITORY])
        .select(TEAM, "anchor")
        .toDF("left", "right")
    )
    repository_counts = anchors.groupBy(F.col("anchor").alias(TEAM)).count()
    members = checkpoint(
        teams.select(F.col("name").alias(TEAM))
        .distinct()
        .join(connected_components(edges).withColumnRenamed("node", TEAM), TEAM, "left")
        .join(repository_counts, TEAM, "left")
        .select(TEAM, F.coalesce("component", TEAM).alias("cluster_name"), "count")
        .fillna(0)
    )
    sizes = members.groupBy("cluster_name").agg(
        F.count("*").alias("team_count"), F.sum("count").alias("repository_count")
    )
    return lookup_join(members, sizes, ["cluster_name"]).select(TEAM, *sizes.columns)
