"""Rebuild the entire warehouse from the import log and archived raw data."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame

from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.ingest.load_files import append_missing_ids
from shipmeter.ingest.runs import replay_import_runs
from shipmeter.ingest.teams import import_teams
from shipmeter.marts.publish import publish_marts
from shipmeter.marts.stored import TEAM_BUCKETS
from shipmeter.sources.fact_table import FactTable, Grain
from shipmeter.sources.ndjson import write_ndjson
from shipmeter.sources.tables import Table, unique_folder_name


@dataclass(frozen=True)
class Archives:
    """The input datasets for a warehouse recovery."""

    import_runs: DataFrame
    search_pages: DataFrame
    load_lines: DataFrame
    team_pages: DataFrame


@dataclass(frozen=True)
class RecoveryReport:
    """The inputs that a recovery skipped or rejected, and the path of its export."""

    skipped_runs: DataFrame
    rejected_files: DataFrame
    failed_listings: DataFrame
    export_folder: str


def recover_warehouse(
    archives: Archives,
    source_database: str,
    mart_database: str,
    export_root: str,
    *,
    organisation: str | None = None,
    today: date | None = None,
    rule: ReleaseRule = DEFAULT_RULE,
    grain: Grain = "day",
    team_buckets: int = TEAM_BUCKETS,
) -> RecoveryReport:
    """Replay imports, backfill missing IDs from load files, import teams, publish and export.

    Every stage is safe to rerun, so an interrupted job can be restarted from the beginning. Each
    run exports to a new directory under `export_root`.
    """
    spark = archives.search_pages.sparkSession
    fact_table = FactTable(spark, f"{source_database}.pull_requests", grain)
    skipped_df = replay_import_runs(
        archives.import_runs, archives.search_pages, fact_table, organisation
    )
    rejected_df = append_missing_ids(archives.load_lines, fact_table)
    teams_result = import_teams(
        archives.team_pages, Table(spark, f"{source_database}.teams")
    )
    publish_marts(spark, source_database, mart_database, today, rule, team_buckets)
    export_folder = f"{export_root.rstrip('/')}/{unique_folder_name()}"
    write_ndjson(fact_table.read(), export_folder)
    return RecoveryReport(
        skipped_df, rejected_df, teams_result.failed_listings, export_folder
    )
