"""Saved listings of teams and their repositories.

Pages with the same `refreshed_at` form one listing. A listing with any invalid page is incomplete
and is skipped entirely, because its missing teams would otherwise appear to have closed.
"""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.operators.joins import lookup_join
from shipmeter.schemas import TEAMS
from shipmeter.session import checkpoint
from shipmeter.sources.pages import (
    explode_nodes,
    is_valid,
    normalize_teams,
    parse_team_pages,
)


class Listings:
    """Saved team listings, parsed once and checkpointed."""

    def __init__(self, pages: DataFrame) -> None:
        parsed = parse_team_pages(pages).withColumn(
            "body", F.when(~is_valid(), F.col("body"))
        )
        self.pages = checkpoint(parsed)

    def summary(self) -> DataFrame:
        """Return one row per listing with its total and invalid page counts."""
        return self.pages.groupBy("refreshed_at").agg(
            F.count("*").alias("page_count"),
            F.count_if(~is_valid()).alias("invalid_pages"),
        )

    def good(self) -> DataFrame:
        """Return the `refreshed_at` of each listing whose pages are all valid."""
        return self.summary().filter(F.col("invalid_pages") == 0).select("refreshed_at")

    def latest_good(self) -> datetime | None:
        """Return the `refreshed_at` of the latest valid listing, or None if there is none."""
        micros = self.good().agg(F.unix_micros(F.max("refreshed_at"))).first()[0]
        if micros is None:
            return None
        return datetime.fromtimestamp(0, UTC) + timedelta(microseconds=micros)

    def teams_at(self, refreshed_at: datetime | None) -> DataFrame:
        """Return the team table snapshot for one listing; empty if no listing matches."""
        pages = self.pages.filter(F.col("refreshed_at") == F.lit(refreshed_at))
        return normalize_teams(explode_nodes(pages)).select(*TEAMS.names)

    def teams_of_good_listings(self) -> DataFrame:
        """Return the teams from all valid listings, each with its listing's `refreshed_at`."""
        pages = lookup_join(self.pages, self.good(), ["refreshed_at"], "left_semi")
        return normalize_teams(explode_nodes(pages, "refreshed_at")).drop("position")
