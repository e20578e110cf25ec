"""Plans that run the models in `shipmeter.models` against a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shipmeter.models import forecast, lead_time, missed_releases, peer_groups, trends
from shipmeter.plans import defaults
from shipmeter.plans.snapshot import Snapshot


def lead_time_trend_by_team(
    spark: SparkSession, folder: str, origin: date = defaults.TREND_ORIGIN
) -> DataFrame:
    """Fit a lead-time trend for each team."""
    snapshot = Snapshot(spark, folder)
    return trends.lead_time_trend_by_team(
        snapshot.pull_requests, snapshot.owners, origin
    )


def lead_time_change_points(spark: SparkSession, folder: str) -> DataFrame:
    """Detect weeks with a sustained shift in a team's lead time or deploy frequency."""
    snapshot = Snapshot(spark, folder)
    return trends.lead_time_change_points(snapshot.pull_requests, snapshot.owners)


def forecast_team_deploys(
    spark: SparkSession, folder: str, first_week: date = defaults.FIRST_FORECAST_WEEK
) -> DataFrame:
    """Return each team's forecast and actual releases over a four-week horizon."""
    snapshot = Snapshot(spark, folder)
    return forecast.forecast_team_deploys(
        snapshot.pull_requests, snapshot.owners, first_week
    )


def predict_lead_time(
    spark: SparkSession, folder: str, cut: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """The actual and the predicted lead time of the pull requests merged since `cut`."""
    return lead_time.predict_lead_time(
        Snapshot(spark, folder).pull_requests, cut
    ).predictions


def score_missed_releases(
    spark: SparkSession, folder: str, cut: date = defaults.TRAINING_CUTOFF
) -> DataFrame:
    """Score how likely each trunk merge since `cut` is to be a release."""
    return missed_releases.score_missed_releases(
        Snapshot(spark, folder).pull_requests, cut
    ).scores


def cluster_repositories(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster repositories into peer groups."""
    return peer_groups.cluster_repositories(Snapshot(spark, folder).pull_requests)
