"""Detect which teams have stale mart rows after repository ownership changes."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.operators.teams import teams_repositories_relation
from shipmeter.operators.versions import union_all
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint
from shipmeter.sources.catalog import define_view
from shipmeter.sources.tables import Table

BRIDGE = "teams_repositories_relation"

TEAM_MARTS = (
    "process_time_by_team_name",
    "process_time_history_by_team_name",
    "deploy_count_by_team_name",
)

_FINGERPRINT = "shipmeter.bridge.fingerprint"


def publish_bridge(
    spark: SparkSession, source_database: str, mart_database: str
) -> DataFrame:
    """Define the bridge as a view over the team tables and return its current rows."""
    teams, teams_to_show = (
        Table(spark, f"{source_database}.{name}") for name in ("teams", "teams_to_show")
    )
    relation = teams_repositories_relation(teams.read(), teams_to_show.read())
    select_sql = f"SELECT name AS {TEAM}, explode(repositories.nodes.nameWithOwner) AS {REPOSITORY}"
    define_view(
        spark,
        Table(spark, f"{mart_database}.{BRIDGE}").name,
        f"SELECT {TEAM}, {REPOSITORY} FROM ({select_sql} FROM {teams.name}) "
        f"JOIN {teams_to_show.name} USING ({TEAM})",
    )
    return relation


class OwnershipState:
    """The published bridge's current `relation` and the snapshot used for the last mart build.

    The snapshot is stored in `<bridge>_as_built`. `fingerprint` identifies the current relation
    and `recorded` identifies the snapshot.
    """

    def __init__(
        self, spark: SparkSession, source_database: str, mart_database: str
    ) -> None:
        self._as_built = Table(spark, f"{mart_database}.{BRIDGE}_as_built")
        self.relation = checkpoint(
            publish_bridge(spark, source_database, mart_database)
        )
        checksum = F.sum(F.xxhash64(TEAM, REPOSITORY).cast("decimal(20,0)"))
        self.fingerprint = ":".join(
            map(str, self.relation.agg(F.count("*"), checksum).first())
        )
        self.recorded = self._as_built.get_property(_FINGERPRINT)

    def moved_teams(self) -> DataFrame:
        """Return the teams whose bridge rows differ from the snapshot."""
        diff = _compare(self._as_built.read(), self.relation)
        return checkpoint(diff.filter("rows_removed + rows_added > 0").select(TEAM))

    def record(self) -> None:
        """Save the current relation as the snapshot. Call only after all marts reflect it."""
        if self.recorded != self.fingerprint:
            self._as_built.replace(self.relation, {_FINGERPRINT: self.fingerprint})


def diff_by_team(
    before: Mapping[str, DataFrame], after: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the before, after, removed and added row counts for each named output and team."""
    return union_all(
        *(
            _compare(df, after[name]).select(F.lit(name).alias("output_name"), "*")
            for name, df in before.items()
        )
    )


def _compare(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count row differences per team, comparing all columns and counting each duplicate."""
    tagged = before.withColumn("_new", F.lit(False)).union(
        after.withColumn("_new", F.lit(True))
    )
    row_counts = tagged.groupBy(
        *(tagged[index] for index in range(len(before.columns)))
    ).agg(
        F.count_if(~F.col("_new")).alias("_before"), F.count_if("_new").alias("_after")
    )
    delta = F.col("_after") - F.col("_before")
    return row_counts.groupBy(TEAM).agg(
        F.sum("_before").alias("rows_before"),
        F.sum("_after").alias("rows_after"),
        F.sum(F.greatest(-delta, F.lit(0))).alias("rows_removed"),
        F.sum(F.greatest(delta, F.lit(0))).alias("rows_added"),
    )
