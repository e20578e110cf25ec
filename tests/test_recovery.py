"""Tests for jobs run sequentially on shared tables: recovery, renames, and ownership changes."""

from __future__ import annotations

import itertools
import json
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shipmeter.functions.pull_request import merge_day
from shipmeter.ingest.renames import apply_repository_renames
from shipmeter.marts.publish import publish_marts, update_marts
from shipmeter.marts.reorganise import BRIDGE, TEAM_MARTS
from shipmeter.marts.stored import StoredMart
from shipmeter.operators.teams import teams_to_show
from shipmeter.periods import to_instant
from shipmeter.plans import marts as plans
from shipmeter.recovery import Archives, recover_warehouse
from shipmeter.schemas import IMPORT_RUNS, PULL_REQUEST_COLUMNS, SEARCH_PAGES, TEAMS
from shipmeter.sources import pages
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import SMALL_PARTITION_COUNT, PartitionedTable, Table
from shipmeter.streaming.pull_requests import stream_pull_requests
from tests import builders
from tests.builders import (
    Stopped,
    facts,
    make_df,
    ids_of,
    node,
    pull_request,
    collect_rows,
    team,
)

TODAY = date(2024, 2, 1)


@pytest.fixture
def set_teams(spark, database):
    Table(spark, f"{database}.teams_to_show").replace(
        teams_to_show(spark, ["alpha", "beta"])
    )
    return lambda *teams: Table(spark, f"{database}.teams").replace(
        make_df(spark, teams, TEAMS)
    )


def test_recovery_after_streaming_and_interruption_hides_internal_columns(
    spark, database, set_teams, stop_at_statement, tmp_path
):
    table = FactTable(spark, f"{database}.pull_requests")
    input_dir = str(tmp_path / "inbox")
    pages.write_page_files(
        builders.search_pages(spark, [node("streamed", "2024-01-01")]), input_dir
    )
    page_stream = pages.stream_page_files(spark, input_dir, SEARCH_PAGES, 1 << 20)
    stream_pull_requests(page_stream, table, str(tmp_path / "progress"))
    archives = Archives(
        make_df(spark, [(1, to_instant("2024-01-11"), None, None, None)], IMPORT_RUNS),
        make_df(
            spark,
            [builders.search_page(1, [node("replayed", "2024-01-10")])],
            SEARCH_PAGES,
        ),
        builders.load_lines(
            spark,
            [
                pull_request(pr_id, "2024-01-05", title="First")
                for pr_id in ("replayed", "loaded")
            ],
            [
                pull_request("loaded", "2024-01-10T01:00", title="Last"),
                {"id": "unmerged"},
            ],
            [pull_request("rejected", "2024-01-05"), "not JSON"],
        ),
        builders.team_pages(spark, ("2024-01-01", [team("alpha", "acme/api")])),
    )

    def recover():
        return recover_warehouse(
            archives, database, database, str(tmp_path), today=TODAY
        )

    for step in (3, 22):
        stop_at_statement(step)
        with pytest.raises(Stopped):
            recover()
        assert "streamed" in ids_of(spark.sql(f"SELECT * FROM {table.name}"))
    report = recover()

    detail_df = spark.table(f"{database}.process_time_by_team_name")
    assert detail_df.columns == ["teamName", "process_time_hour", *PULL_REQUEST_COLUMNS]
    assert collect_rows(detail_df, "id", "title") == [
        ("loaded", "Last"),
        ("replayed", "Change"),
        ("streamed", "Change"),
    ]
    exported_lines = collect_rows(spark.read.text(report.export_folder))
    assert [tuple(json.loads(line)) for (line,) in exported_lines] == [
        PULL_REQUEST_COLUMNS
    ] * 3
    assert collect_rows(report.rejected_files, "file_id") == [(3,)]


def test_recovery_skips_rebalance_when_writing_few_partitions(
    spark, awkward, monkeypatch, capsys
):
    rebalance_flags = defaultdict(list)
    original_store = PartitionedTable._store

    def store_spy(table, rows, **options):
        if "title" in rows.columns:
            rows.explain()
            rebalance_flags[table.short_name].append(
                "REBALANCE" in capsys.readouterr().out
            )
        return original_store(table, rows, **options)

    monkeypatch.setattr(PartitionedTable, "_store", store_spy)
    max_partition_bytes = spark.conf.get("spark.sql.files.maxPartitionBytes")
    plans.recover_warehouse(spark, awkward)
    copy_flag, replay_flag, *_ = rebalance_flags["pull_requests"]
    assert [copy_flag, replay_flag, *rebalance_flags["process_time_by_team_name"]] == [
        False
    ] * 3
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == max_partition_bytes


def test_writing_many_partitions_produces_one_file_per_partition(spark, database):
    days = [TODAY + timedelta(offset) for offset in range(SMALL_PARTITION_COUNT + 1)]
    df = facts(
        spark, *(pull_request(pr_id, str(day)) for day in days for pr_id in "abc")
    )
    table = FactTable(spark, f"{database}.pull_requests")
    table.replace(df.repartition(3), spread=len(days))
    assert len(table.read().inputFiles()) == len(days)


def test_repository_name_swap_is_idempotent_across_retries(
    spark, database, stop_at_statement
):
    def make_facts(**repo_by_id):
        rows = (
            pull_request(pr_id, "2024-01-01", repo=repo)
            for pr_id, repo in repo_by_id.items()
        )
        return facts(spark, *rows)

    table = FactTable(spark, f"{database}.pull_requests")
    table.replace(make_facts(a="x", old="x", b="y", c="split", d="split"))
    staged_df = make_facts(a="y", b="x", c="half", d="split")
    for attempt in itertools.count(1):
        stop_at_statement(2 * attempt)
        try:
            apply_repository_renames(table, staged_df)
            break
        except Stopped:
            assert table.read().count() == 5
    stop_at_statement(0)
    assert collect_rows(apply_repository_renames(table, staged_df)) == [
        ("x", "y", 2),
        ("y", "x", 1),
    ]
    assert collect_rows(table.read()) == collect_rows(
        make_facts(a="y", old="y", b="x", c="split", d="split")
    )


@pytest.mark.parametrize(
    ("old", "new"), [("acme/early", "acme/late"), ("acme/late", "acme/early")]
)
def test_incremental_update_matches_full_rebuild_when_end_date_changes(
    spark, database, set_teams, old, new
):
    merge_day_by_repo = {"acme/early": 2, "acme/api": 10, "acme/late": 14}
    rows = (
        pull_request(repo, f"2024-01-{day:02}", "2024-01-01", repo, title="Release 1")
        for repo, day in merge_day_by_repo.items()
    )
    FactTable(spark, f"{database}.pull_requests").replace(facts(spark, *rows))
    marts = [Table(spark, f"{database}.{name}") for name in TEAM_MARTS]
    set_teams(team("alpha", "acme/api"), team("beta", old))
    publish_marts(spark, database, database, TODAY)
    detail_mart = StoredMart(spark, marts[0].name, merge_day(), "day")
    detail_mart.rebuild(
        detail_mart.read().withColumn("url", F.lit("as stored")), detail_mart.basis()
    )

    set_teams(team("alpha", "acme/api"), team("beta", new))
    assert ("beta", new) in collect_rows(spark.table(f"{database}.{BRIDGE}"))
    update_marts(spark, database, database, TODAY)
    files_before_rerun = [mart.read().inputFiles() for mart in marts]
    update_marts(spark, database, database, TODAY)
    assert [mart.read().inputFiles() for mart in marts] == files_before_rerun
    assert collect_rows(marts[0].read().filter("url = 'as stored'"), "teamName") == [
        ("alpha",)
    ]

    updated_rows = [collect_rows(mart.read().drop("url")) for mart in marts]
    publish_marts(spark, database, database, TODAY)
    assert updated_rows == [collect_rows(mart.read().drop("url")) for mart in marts]
