"""Plans that build the bridge and marts from a snapshot, write them and read them back."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter import nightly, recovery
from shipmeter.functions import pull_request as pr
from shipmeter.ingest.teams import import_teams
from shipmeter.marts import deploys, lead_time, publish, refresh, reorganise
from shipmeter.operators.calendars import order_by_date
from shipmeter.operators.versions import union_all
from shipmeter.periods import Moment, Period, expand_days, to_instant
from shipmeter.plans import defaults
from shipmeter.plans.snapshot import Sandbox, Snapshot
from shipmeter.schemas import REPOSITORY
from shipmeter.session import checkpoint
from shipmeter.sources.fact_table import Grain


def teams_repositories_relation(spark: SparkSession, folder: str) -> DataFrame:
    """Return the bridge from shown teams to repositories and register it as a temp view."""
    bridge_df = Snapshot(spark, folder).relation
    bridge_df.createOrReplaceTempView(publish.BRIDGE)
    return bridge_df


def process_time_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the organisation's trailing count and median lead time, newest date first."""
    sandbox = Sandbox(spark, folder)
    mart_df = lead_time.process_time_history(sandbox.pull_requests)
    return order_by_date(sandbox.table("process_time_history", mart_df).read())


def process_time_by_team_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per non-bot pull request and owning team, with its lead time."""
    sandbox = Sandbox(spark, folder)
    mart_df = lead_time.process_time_by_team_name(
        sandbox.pull_requests, sandbox.relation
    )
    return sandbox.table("process_time_by_team_name", mart_df).read()


def process_time_history_by_team_name(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's lead-time quartiles over the long and short windows, newest date first."""
    sandbox = Sandbox(spark, folder)
    mart_df = lead_time.process_time_history_by_team_name(
        sandbox.pull_requests, sandbox.relation
    )
    return order_by_date(
        sandbox.table("process_time_history_by_team_name", mart_df).read()
    )


def deploy_count(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return the organisation's trailing release count, newest date first."""
    sandbox = Sandbox(spark, folder)
    mart_df = deploys.deploy_count(sandbox.pull_requests, today)
    return order_by_date(sandbox.table("deploy_count", mart_df).read())


def deploy_count_by_team_name(
    spark: SparkSession, folder: str, today: date = defaults.TODAY
) -> DataFrame:
    """Return each team's trailing release count, newest date first."""
    sandbox = Sandbox(spark, folder)
    mart_df = deploys.deploy_count_by_team_name(
        sandbox.pull_requests, sandbox.relation, today
    )
    return order_by_date(sandbox.table("deploy_count_by_team_name", mart_df).read())


def process_time_history_by_repository(spark: SparkSession, folder: str) -> DataFrame:
    """Return each repository's trailing median, p75 and p95 lead time."""
    quantiles = {"hours_median": 0.5, "hours_75pctile": 0.75, "hours_95pctile": 0.95}
    facts_df = Snapshot(spark, folder).pull_requests
    return lead_time.process_time_history_by(
        facts_df, {REPOSITORY: pr.repository()}, quantiles
    )


def publish_marts(
    spark: SparkSession,
    folder: str,
    today: date = defaults.TODAY,
    team_buckets: int = defaults.TEAM_BUCKETS,
) -> DataFrame:
    """Publish all outputs, register them as unqualified temp views, and return a summary."""
    sandbox = Sandbox(spark, folder)
    sandbox.attach("pull_requests", "teams", "teams_to_show")
    publish.publish_marts(
        spark, sandbox.database, sandbox.database, today, team_buckets=team_buckets
    )
    for name in publish.OUTPUTS:
        spark.table(sandbox.name(name)).createOrReplaceTempView(name)
    return publish.describe_outputs(spark, sandbox.database).drop("hours_total")


def keep_marts_current(
    spark: SparkSession,
    folder: str,
    today: date = defaults.LAST_NIGHT,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
    team_buckets: int = defaults.TEAM_BUCKETS,
) -> DataFrame:
    """Publish the marts, refresh them nightly from a growing archive, and summarise each run."""
    sandbox = Sandbox(spark, folder)
    sandbox.fact_table(grain)
    sandbox.attach("teams", "teams_to_show")
    databases = sandbox.database, sandbox.database
    initial_date, *run_dates = sorted(expand_days([today], defaults.NIGHTS, 0))
    publish.publish_marts(spark, *databases, initial_date, team_buckets=team_buckets)

    summaries = []
    archives = sandbox.growing_archive(
        to_instant(run_date) + defaults.NIGHTLY_START_OFFSET for run_date in run_dates
    )
    for run_date, archive in zip(run_dates, archives):
        report = nightly.run_nightly_refresh(
            archive, *databases, organisation=organisation, today=run_date
        )
        outputs_df = publish.describe_outputs(spark, sandbox.database)
        summary_df = outputs_df.filter(F.col("output_name") != publish.BRIDGE).select(
            F.lit(run_date).alias("night"),
            "output_name",
            F.lit(report.import_ok).alias("import_ok"),
            *outputs_df.drop("output_name").columns,
        )
        summaries.append(checkpoint(summary_df))
    return union_all(*summaries)


def nightly_refresh(
    spark: SparkSession,
    folder: str,
    start: Moment | None = defaults.CATCH_UP_START,
    today: date = defaults.TODAY,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
    team_buckets: int = defaults.TEAM_BUCKETS,
) -> DataFrame:
    """Import pull requests and teams, publish the marts, and return the team lead-time series."""
    sandbox = Sandbox(spark, folder)
    sandbox.fact_table(grain)
    sandbox.table("teams", sandbox.read("teams"))
    sandbox.attach("teams_to_show")
    nightly.nightly_refresh(
        sandbox.read("pr_search_pages"),
        sandbox.read("team_pages"),
        sandbox.database,
        sandbox.database,
        start=start,
        organisation=organisation,
        today=today,
        team_buckets=team_buckets,
    )
    return order_by_date(sandbox.table("process_time_history_by_team_name").read())


def refresh_mart_after_reload(
    spark: SparkSession,
    folder: str,
    period: Period = defaults.RELOAD_PERIOD,
    grain: Grain = defaults.GRAIN,
) -> DataFrame:
    """Write the lead-time mart, reload `period` from staging, and return the refreshed mart."""
    sandbox = Sandbox(spark, folder)
    fact_table = sandbox.fact_table(grain)
    mart = sandbox.table(
        "process_time_history", lead_time.process_time_history(fact_table.read())
    )
    fact_table.replace_range(sandbox.read("pull_requests_reindex"), period)
    refresh.refresh_after_reload(mart, fact_table, period)
    return order_by_date(mart.read())


def refresh_marts_after_team_import(
    spark: SparkSession,
    folder: str,
    today: date = defaults.TODAY,
    grain: Grain = defaults.GRAIN,
    team_buckets: int = 4,
) -> DataFrame:
    """Publish the marts, refresh them after a team import, and return the diff per team."""
    sandbox = Sandbox(spark, folder)
    sandbox.fact_table(grain)
    sandbox.attach("teams_to_show")
    teams_table = sandbox.table("teams", sandbox.read("teams"))
    publish.publish_marts(
        spark, sandbox.database, sandbox.database, today, team_buckets=team_buckets
    )
    names = publish.BRIDGE, *reorganise.TEAM_MARTS
    before = {name: checkpoint(sandbox.table(name).read()) for name in names}
    import_teams(sandbox.read("team_pages"), teams_table)
    publish.update_marts(spark, sandbox.database, sandbox.database, today)
    return reorganise.diff_by_team(
        before, {name: sandbox.table(name).read() for name in names}
    )


def recover_warehouse(
    spark: SparkSession,
    folder: str,
    today: date = defaults.TODAY,
    organisation: str | None = defaults.ORGANISATION,
    grain: Grain = defaults.GRAIN,
    team_buckets: int = defaults.TEAM_BUCKETS,
) -> DataFrame:
    """Replay imports, backfill gaps, import teams, publish and export; return the detail mart."""
    sandbox = Sandbox(spark, folder)
    sandbox.fact_table(grain)
    sandbox.table("teams", sandbox.read("teams"))
    sandbox.attach("teams_to_show")
    archives = map(
        sandbox.read, ("import_runs", "pr_search_pages", "pr_load_lines", "team_pages")
    )
    report = recovery.recover_warehouse(
        recovery.Archives(*archives),
        sandbox.database,
        sandbox.database,
        f"{sandbox.home}/exports",
        organisation=organisation,
        today=today,
        team_buckets=team_buckets,
    )
    sandbox.table("skipped_runs", report.skipped_runs)
    sandbox.table("failed_listings", report.failed_listings)
    return sandbox.table("process_time_by_team_name").read()
