"""Derive repository ownership from the nested team table and attribute facts to owning teams."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.operators.joins import SparseLookup, lookup_join
from shipmeter.schemas import REPOSITORY, TEAM

# Repository-to-owner rows, as a plain DataFrame or a lookup from `prepare_owner_lookup`.
Owners = DataFrame | SparseLookup

# Maximum number of repository names to push down to the Parquet reader. It checks only the min and
# max of a long IN list against row group statistics, so sorted names are split into several lists.
_MAX_PUSHDOWN_REPOSITORIES = 1000
_NAME_LISTS = 16


def teams_to_show(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Build a DataFrame of the teams to report on, for callers that list them in their config."""
    team_names = F.array(*map(F.lit, names)).cast("array<string>")
    return spark.range(1).select(F.explode(team_names).alias(TEAM))


def explode_team_repositories(teams: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per repository entry of each team. Teams without entries are dropped."""
    entries = F.explode("repositories.nodes.nameWithOwner")
    return teams.select(
        *extra_cols, F.col("name").alias(TEAM), entries.alias(REPOSITORY)
    )


def filter_shown_teams(pairs: DataFrame, shown_teams: DataFrame) -> DataFrame:
    """Keep the rows of teams in `shown_teams`, repeated once per occurrence of the team there."""
    team_counts = shown_teams.groupBy(TEAM).agg(F.count("*").alias("_times"))
    repeat_index = F.explode(F.sequence(F.lit(1), "_times"))
    return (
        lookup_join(pairs, team_counts, [TEAM])
        .withColumn("_times", repeat_index)
        .drop("_times")
    )


def teams_repositories_relation(teams: DataFrame, shown_teams: DataFrame) -> DataFrame:
    """Build the bridge table from shown teams to their repositories, used by the team marts.

    Nothing is deduplicated: a duplicate team, entry or shown name counts its pull requests again.
    """
    return filter_shown_teams(explode_team_repositories(teams), shown_teams)


def get_ownership_pairs(teams: DataFrame, *extra_cols: str) -> DataFrame:
    """Return the distinct (team, repository) pairs in which both names are non-null."""
    return (
        explode_team_repositories(teams, *extra_cols)
        .dropna(subset=[TEAM, REPOSITORY])
        .distinct()
    )


def get_shown_owners(
    teams: DataFrame, shown_teams: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the deduplicated bridge table, so that a pull request counts once per owning team."""
    names = shown_teams.select(F.col(TEAM).alias("name")).distinct()
    return get_ownership_pairs(
        lookup_join(teams, names, ["name"], "left_semi"), *extra_cols
    )


def prepare_owner_lookup(all_facts: DataFrame, owners: DataFrame) -> SparseLookup:
    """Build a reusable `owners` lookup for attributing several subsets of `all_facts` to teams."""
    return SparseLookup(owners, [REPOSITORY], all_facts)


def build_ownership_prefilter(
    owners: DataFrame, at_most: int = _MAX_PUSHDOWN_REPOSITORIES
) -> Column:
    """A filter for the scan that keeps at least the pull requests with a row in `owners`.

    It names the repositories if there are `at_most` so many, and else keeps everything.
    """
    names = [
        name
        for (name,) in owners.select(REPOSITORY).dropna().distinct().take(at_most + 1)
    ]
    if len(names) > at_most:
        return F.lit(True)
    names, chunk_size = sorted(names), len(names) // _NAME_LISTS + 1
    chunks = (
        names[start : start + chunk_size] for start in range(0, len(names), chunk_size)
    )
    return reduce(
        or_, map(F.col("repository.nameWithOwner").isin, chunks), F.lit(False)
    )


def attribute_to_teams(facts: DataFrame, owners: Owners) -> DataFrame:
    """Join facts to `owners` on repository, returning each fact once per matching owner row.

    Facts without an owner are dropped, nearly all of them before any shuffle.
    """
    lookup = (
        owners
        if isinstance(owners, SparseLookup)
        else SparseLookup(owners, [REPOSITORY])
    )
    return lookup.join(facts)
