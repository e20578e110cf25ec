"""Plans that run the `shipmeter.analytics` reports against a snapshot."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from shipmeter.analytics import (
    approximate,
    contributors,
    incidents,
    influence,
    lead_time,
    ownership,
    quality,
    releases,
    stability,
    team_activity,
)
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.operators.trailing import DAY
from shipmeter.periods import Period
from shipmeter.plans import defaults
from shipmeter.plans.snapshot import Sandbox, Snapshot
from shipmeter.sources.fact_table import DatePartitionedTable, Grain


def lead_time_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up quarterly lead time by repository, by owner and overall."""
    return lead_time.lead_time_rollup(Snapshot(spark, folder).pull_requests)


def lead_time_by_size_and_reviews(spark: SparkSession, folder: str) -> DataFrame:
    """Compute lead-time quartiles by change size and review count."""
    return lead_time.lead_time_by_size_and_reviews(
        Snapshot(spark, folder).pull_requests
    )


def lead_time_by_label(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly volume and lead time per label."""
    return lead_time.lead_time_by_label(Snapshot(spark, folder).pull_requests)


def lead_time_stages_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Split each team's monthly lead time into time before and after a pull request is opened."""
    snapshot = Snapshot(spark, folder)
    return lead_time.lead_time_stages_by_team(snapshot.pull_requests, snapshot.owners)


def lead_time_against_team_window(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pull request's lead time with its team's trailing quartiles."""
    snapshot = Snapshot(spark, folder)
    return lead_time.lead_time_against_team_window(
        snapshot.pull_requests, snapshot.owners
    )


def lead_time_against_merge_day(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each pull request's lead time with the organisation's quartiles on its merge day."""
    return lead_time.lead_time_against_merge_day(Snapshot(spark, folder).pull_requests)


def waiting_share_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the organisation's trailing quartiles of the share of lead time spent open."""
    return lead_time.waiting_share_history(Snapshot(spark, folder).pull_requests)


def waiting_share_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's monthly quartiles of the share of lead time spent open."""
    snapshot = Snapshot(spark, folder)
    return lead_time.waiting_share_by_team(snapshot.pull_requests, snapshot.owners)


def slowest_pull_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Each team's ten slowest pull requests of each month."""
    snapshot = Snapshot(spark, folder)
    return lead_time.slowest_pull_requests(snapshot.pull_requests, snapshot.owners)


def team_monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compare teams on monthly throughput, lead time and deploys."""
    snapshot = Snapshot(spark, folder)
    return team_activity.team_monthly_scorecard(snapshot.pull_requests, snapshot.owners)


def change_size_history_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's trailing churn, change size and share of unreviewed merges."""
    snapshot = Snapshot(spark, folder)
    return team_activity.change_size_history_by_team(
        snapshot.pull_requests, snapshot.owners
    )


def deploys_per_developer_history(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute each team's trailing deploys per active developer."""
    snapshot = Snapshot(spark, folder)
    return team_activity.deploys_per_developer_history(
        snapshot.pull_requests, snapshot.owners, today
    )


def open_work_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's daily work in progress and its age."""
    snapshot = Snapshot(spark, folder)
    return team_activity.open_work_history(snapshot.pull_requests, snapshot.owners)


def team_deploy_calendar(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute the release count and days since the last release per team and date."""
    snapshot = Snapshot(spark, folder)
    return team_activity.team_deploy_calendar(
        snapshot.pull_requests, snapshot.owners, today
    )


def classify_releases(
    spark: SparkSession, folder: str, rule: ReleaseRule = DEFAULT_RULE
) -> DataFrame:
    """Classify each pull request as a release or not, with the reason."""
    return releases.classify_releases(Snapshot(spark, folder).pull_requests, rule)


def deploy_window_members(
    spark: SparkSession, folder: str, today: date = defaults.DRILL_DOWN_DAY
) -> DataFrame:
    """List the releases in each date's window of the deploy series."""
    return releases.deploy_window_members(Snapshot(spark, folder).pull_requests, today)


def release_intervals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the typical and maximum interval between releases per repository."""
    return releases.release_intervals(Snapshot(spark, folder).pull_requests)


def commit_to_release_time(spark: SparkSession, folder: str) -> DataFrame:
    """Match each change to the release that deployed it."""
    return releases.commit_to_release_time(Snapshot(spark, folder).pull_requests)


def release_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Count the changes, lines and authors in each release."""
    return releases.release_contents(Snapshot(spark, folder).pull_requests)


def branch_chain_to_trunk(spark: SparkSession, folder: str) -> DataFrame:
    """Find when each change reached a trunk branch, following any intermediate merges."""
    return releases.branch_chain_to_trunk(Snapshot(spark, folder).pull_requests)


def change_failure_rate_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's monthly share of releases that needed a fix, and the time to fix."""
    snapshot = Snapshot(spark, folder)
    return stability.change_failure_rate_by_team(
        snapshot.pull_requests, snapshot.owners
    )


def downtime_by_team(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Compute each team's monthly hours with an open incident, through the end of `today`."""
    snapshot = Snapshot(spark, folder)
    cutoff = today + timedelta(days=1)
    return incidents.downtime_by_team(
        snapshot.read("incidents"), snapshot.owners, cutoff
    )


def release_incidents_by_team(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's monthly post-release incident rate and time to restore."""
    snapshot = Snapshot(spark, folder)
    incidents_df = snapshot.read("incidents")
    return incidents.release_incidents_by_team(
        snapshot.pull_requests, incidents_df, snapshot.owners
    )


def repository_influence_on_lead_time(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each team's monthly median lead time with and without each of its repositories."""
    snapshot = Snapshot(spark, folder)
    return influence.repository_influence_on_lead_time(
        snapshot.pull_requests, snapshot.owners
    )


def contributor_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how concentrated each repository's contributions are among its authors."""
    return contributors.contributor_concentration(Snapshot(spark, folder).pull_requests)


def contributor_ramp_up(spark: SparkSession, folder: str) -> DataFrame:
    """Track retention and lead time for each monthly cohort of new contributors."""
    return contributors.contributor_ramp_up(Snapshot(spark, folder).pull_requests)


def suggest_repository_owners(spark: SparkSession, folder: str) -> DataFrame:
    """For each unowned repository, suggest the team whose members contribute to it most."""
    snapshot = Snapshot(spark, folder)
    return contributors.suggest_repository_owners(
        snapshot.pull_requests, snapshot.read("teams")
    )


def ownership_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report which repositories appear in no team chart and which appear in several."""
    snapshot = Snapshot(spark, folder)
    teams_df = snapshot.read("teams")
    shown_teams_df = snapshot.read("teams_to_show")
    return ownership.ownership_coverage(
        snapshot.pull_requests, teams_df, shown_teams_df
    )


def team_total_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly team counts with the organisation's totals."""
    snapshot = Snapshot(spark, folder)
    return ownership.team_total_reconciliation(
        snapshot.pull_requests, snapshot.relation
    )


def ownership_changes(spark: SparkSession, folder: str) -> DataFrame:
    """List the repositories each team would gain or lose in the next team import."""
    snapshot = Snapshot(spark, folder)
    return ownership.ownership_changes(
        snapshot.listings, snapshot.read("teams"), snapshot.pull_requests
    )


def ownership_history(spark: SparkSession, folder: str) -> DataFrame:
    """Write the repository ownership history to a table and read it back."""
    sandbox = Sandbox(spark, folder)
    return sandbox.table(
        "ownership_history", ownership.ownership_history(sandbox.listings)
    ).read()


def lead_time_by_owner_at_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Compute monthly lead time, attributed to the owning team as of the merge."""
    snapshot = Snapshot(spark, folder)
    shown_teams_df = snapshot.read("teams_to_show")
    return ownership.lead_time_by_owner_at_merge(
        snapshot.pull_requests, snapshot.listings, shown_teams_df
    )


def detect_repository_renames(spark: SparkSession, folder: str) -> DataFrame:
    """Find repositories that have a different name in the staging table."""
    snapshot = Snapshot(spark, folder)
    staged_df = snapshot.read("pull_requests_reindex")
    teams_df = snapshot.read("teams")
    return ownership.detect_repository_renames(
        snapshot.pull_requests, staged_df, teams_df
    )


def ownership_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Group teams whose metrics overlap because they share repositories."""
    return ownership.ownership_clusters(Snapshot(spark, folder).read("teams"))


def organisation_merges_between(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.LISTING_PERIOD,
    organisation: str | None = defaults.ORGANISATION,
) -> DataFrame:
    """List an organisation's merges in `period` with their lead times."""
    merges_df = Snapshot(spark, folder).merges_in(period)
    return quality.organisation_merges_between(merges_df, period, organisation)


def pull_request_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report, per repository, the rows that distort the metrics or are excluded from them."""
    return quality.pull_request_quality_report(Snapshot(spark, folder).pull_requests)


def bot_share_by_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the monthly share of bot activity per repository."""
    return quality.bot_share_by_repository(Snapshot(spark, folder).pull_requests)


def daily_merge_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Count merges for every calendar date to reveal days the importer missed."""
    return quality.daily_merge_calendar(Snapshot(spark, folder).pull_requests)


def reindex_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Report what promoting the staging table would insert, delete or update."""
    snapshot = Snapshot(spark, folder)
    return quality.reindex_diff(
        snapshot.pull_requests, snapshot.read("pull_requests_reindex")
    )


def approx_process_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the organisation's lead-time series using an approximate median."""
    return approximate.approx_process_time_history(
        Snapshot(spark, folder).pull_requests
    )


def approx_active_contributors(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate trailing counts of active developers and repositories."""
    return approximate.approx_active_contributors(Snapshot(spark, folder).pull_requests)


def approx_lead_time_from_daily_summaries(
    spark: SparkSession, folder: str, grain: Grain = defaults.GRAIN
) -> DataFrame:
    """Write daily summaries and estimate each team's quarterly lead time from them alone."""
    sandbox = Sandbox(spark, folder)
    summary_table = DatePartitionedTable(
        spark, sandbox.name("daily_lead_time_summaries"), DAY, grain
    )
    summary_table.replace(approximate.daily_lead_time_summaries(sandbox.pull_requests))
    return approximate.team_lead_time_from_summaries(
        summary_table.read(), sandbox.owners
    )
