"""Team downtime and release failure reports based on incident tracker tickets."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions.instants import (
    MICROS_PER_SECOND,
    SECONDS_PER_HOUR,
    seconds_to_hours,
    seconds_between,
    utc_date,
    utc_midnight,
)
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.asof import with_next_event
from shipmeter.operators.intervals import merge_intervals
from shipmeter.operators.pull_requests import filter_releases
from shipmeter.operators.quantiles import Stats, group_stats
from shipmeter.operators.teams import attribute_to_teams
from shipmeter.periods import Moment, to_instant
from shipmeter.schemas import REPOSITORY, TEAM
from shipmeter.session import checkpoint

# Attribution window: the maximum time between a release and an incident attributed to it.
SUSPECT_HOURS = 24

_MICROS_PER_HOUR = MICROS_PER_SECOND * SECONDS_PER_HOUR


def downtime_by_team(
    incidents: DataFrame, owners: DataFrame, cut_off: Moment
) -> DataFrame:
    """Return each team's monthly outage count, downtime hours and longest outage duration.

    A team's overlapping or adjacent tickets are merged into one outage across all its repositories.
    The longest outage is measured in full, even if it spans months. End times are capped at
    `cut_off`, which also ends open tickets. Tickets with a non-positive duration are ignored.
    """
    end = F.unix_micros(F.least("resolved_at", F.lit(to_instant(cut_off))))
    tickets = incidents.select(
        F.col("repository").alias(REPOSITORY),
        F.unix_micros("opened_at").alias("start"),
        end.alias("end"),
    ).filter(F.col("start") < F.col("end"))
    outages = merge_intervals(attribute_to_teams(tickets, owners), [TEAM])

    def truncate_to_month(micros: Column) -> Column:
        return F.trunc(utc_date(F.timestamp_micros(micros)), "month")

    first_month = truncate_to_month(F.col("start"))
    last_month = truncate_to_month(F.col("end") - 1)
    months = F.explode(
        F.sequence(first_month, last_month, F.make_ym_interval(F.lit(0), F.lit(1)))
    )
    month_start, month_end = (
        F.unix_micros(utc_midnight(F.add_months("month_start", n))) for n in (0, 1)
    )
    overlap_micros = F.least("end", month_end) - F.greatest("start", month_start)
    return (
        outages.withColumn("month_start", months)
        .groupBy(TEAM, "month_start")
        .agg(
            F.count("*").alias("outage_count"),
            (F.sum(overlap_micros) / _MICROS_PER_HOUR).alias("downtime_hours"),
            (F.max(F.col("end") - F.col("start")) / _MICROS_PER_HOUR).alias(
                "longest_outage_hours"
            ),
        )
    )


def release_events(
    pull_requests: DataFrame, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Return the `repository`, `release_id` and `released_at` of each release."""
    releases = filter_releases(pull_requests, rule)
    events = releases.select("repository.nameWithOwner", "id", "mergedAt")
    return events.toDF("repository", "release_id", "released_at")


def incident_suspects(incidents: DataFrame, releases: DataFrame) -> DataFrame:
    """As-of join each incident to its repository's latest release within `SUSPECT_HOURS`.

    `releases` is the output of `release_events`. Timestamp ties are broken by the smallest id.
    """
    incident_times = incidents.select(
        "incident_id",
        "repository",
        "opened_at",
        (-F.unix_micros("opened_at")).alias("age"),
    )
    release_times = releases.dropna(subset="repository").withColumn(
        "age", -F.unix_micros("released_at")
    )
    matched = with_next_event(
        incident_times, release_times, ["repository"], "age", "latest"
    )
    is_recent = F.col("latest.age") - F.col("age") <= SUSPECT_HOURS * _MICROS_PER_HOUR
    return matched.withColumn("latest", F.when(is_recent, F.col("latest"))).select(
        "incident_id",
        "repository",
        "opened_at",
        "latest.release_id",
        "latest.released_at",
    )


def release_incidents_by_team(
    pull_requests: DataFrame,
    incidents: DataFrame,
    owners: DataFrame,
    rule: ReleaseRule = DEFAULT_RULE,
) -> DataFrame:
    """Return each team's monthly release count, incident rate and median time to restore.

    Each release counts once, even with duplicate rows or multiple attributed tickets. Time to
    restore runs from the earliest opening to the latest resolution of those tickets. The median
    excludes releases with a ticket that is still open or has a negative duration.
    """
    releases = checkpoint(release_events(pull_requests, rule).distinct())
    tickets = incident_suspects(incidents, releases).dropna(subset="released_at")
    is_resolved = (F.col("resolved_at") >= F.col("opened_at")).eqNullSafe(True)
    restore_seconds = seconds_between(F.min("opened_at"), F.max("resolved_at"))
    suspected_releases = (
        tickets.join(incidents.select("incident_id", "resolved_at"), "incident_id")
        .groupBy(*releases.columns)
        .agg(F.when(F.bool_and(is_resolved), restore_seconds).alias("seconds"))
        .withColumn("suspected_count", F.lit(1))
    )
    outcomes = releases.join(suspected_releases, releases.columns, "left").select(
        F.col("repository").alias(REPOSITORY),
        F.trunc(utc_date("released_at"), "month").alias("month_start"),
        F.coalesce("suspected_count", F.lit(0)).alias("suspected_count"),
        "seconds",
    )
    stats = Stats("deploy_count", {"hours_to_restore_median": 0.5}, ["suspected_count"])
    return (
        group_stats(
            attribute_to_teams(outcomes, owners),
            [TEAM, "month_start"],
            "seconds",
            stats,
        )
        .withColumns(seconds_to_hours(*stats.quantiles))
        .withColumn("incident_rate", F.col("suspected_count") / F.col("deploy_count"))
    )
