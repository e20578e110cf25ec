"""End-to-end CLI tests, from saved API response files to published marts."""

from __future__ import annotations

from datetime import timedelta

import pytest

from shipmeter.cli import main
from shipmeter.periods import utc_today
from shipmeter.sources.fact_table import FactTable
from tests import builders
from tests.builders import ids_of, node, pull_request, collect_rows, team


@pytest.fixture
def folder_with(tmp_path):
    def write_input_dir(name, *lines):
        (tmp_path / name).mkdir()
        (tmp_path / name / "saved.json").write_text("\n".join(lines), encoding="utf-8")
        return str(tmp_path / name)

    return write_input_dir


@pytest.fixture
def run(database):
    return lambda *args: main([*args, "--database", database])


def test_builds_marts_from_raw_responses(spark, database, run, folder_with):
    nodes = [
        node("a", "2024-01-01T12:00", title="Deploy 1"),
        node("b", "2024-01-01T13:00"),
    ]
    searches_dir = folder_with(
        "searches", builders.search_body(nodes), "", builders.API_ERROR
    )
    teams_dir = folder_with(
        "teams", *(builders.team_body([team(name, "acme/api")]) for name in "xyz")
    )
    mart_options = ["--mart-database", database, "--today", "2024-01-02"]

    assert run("show-teams", "x", "y") == 0
    assert run("nightly", searches_dir, teams_dir, "--bare", *mart_options) == 0
    assert spark.table(f"{database}.process_time_by_team_name").count() == 4
    assert spark.table(f"{database}.deploy_count").isEmpty()
    assert run("publish", *mart_options, "--release-prefix", "Deploy ") == 0
    assert collect_rows(spark.table(f"{database}.deploy_count"), "deploy_count") == [
        (1,),
        (1,),
    ]


def test_fact_table_maintenance_commands(spark, database, run, folder_with, tmp_path):
    page = builders.search_page(1, [node("a", "2024-01-01"), node("b", "2024-01-09")])
    pages_dir = folder_with("pages", builders.as_json(page))
    export_dir = str(tmp_path / "export")
    steps = [
        (["import-pull-requests", pages_dir, "--end", "2024-01-02"], ["a"]),
        (["backfill", pages_dir, "2024-01-01", "2024-01-10"], ["a", "b"]),
        (["export", export_dir], ["a", "b"]),
        (["delete-range", "2024-01-01", "2024-01-02"], ["b"]),
        (["load", export_dir, "--change-id", "restore"], ["a", "b", "b"]),
        (["load", export_dir, "--change-id", "restore"], ["a", "b", "b"]),
        (["stream-pages", pages_dir, str(tmp_path / "progress")], ["a", "b"]),
        (
            ["import-pull-requests", pages_dir, "--end", "2024-01-10", "--reindex"],
            ["a", "b"],
        ),
        (["promote", "--range", "2024-01-09", "2024-01-10"], ["a", "b"]),
        (["promote", "--force"], ["b"]),
        (["undo-promotion"], ["a", "b"]),
    ]
    for args, expected_ids in steps:
        assert run(*args) == 0
        assert ids_of(spark.table(f"{database}.pull_requests")) == expected_ids, args
    assert run("promote") == 1
    assert ids_of(spark.table(f"{database}.pull_requests")) == ["a", "b"]


def test_invalid_input_returns_exit_code_1_with_error_message(run, folder_with, capsys):
    assert run("import-teams", folder_with("teams", builders.API_ERROR), "--bare") == 1
    assert "no complete listing" in capsys.readouterr().err
    assert run("export", "unused") == 1
    assert "`pull_requests` cannot be found" in capsys.readouterr().err


def test_plan_runs_on_snapshot(spark, awkward, tmp_path):
    output_dir = str(tmp_path / "coverage")
    assert main(["run", "ownership_coverage", awkward, "--output", output_dir]) == 0
    assert "status" in spark.read.parquet(output_dir).columns


def test_plan_defaults_to_current_date_and_can_read_catalog(spark, database, tmp_path):
    yesterday = utc_today() - timedelta(days=1)
    release = pull_request("a", yesterday, title="Release 1")
    FactTable(spark, f"{database}.pull_requests").replace(
        builders.facts(spark, release)
    )

    def run_plan(plan, *options):
        output_dir = str(tmp_path / f"{plan}-{len(options)}")
        assert (
            main(["run", plan, database, "--catalog", "--output", output_dir, *options])
            == 0
        )
        return spark.read.parquet(output_dir)

    assert run_plan("deploy_count").count() >= 2
    assert collect_rows(
        run_plan("deploy_count", "--today", str(yesterday)), "date"
    ) == [(yesterday,)]
    period_options = "--start", "2000-01-01", "--end", str(utc_today())
    assert ids_of(run_plan("organisation_merges_between", *period_options)) == ["a"]
    assert run_plan(
        "organisation_merges_between", *period_options, "--organisation", "other"
    ).isEmpty()
    assert main(["run", "organisation_merges_between", database, "--catalog"]) == 1


def test_import_with_potential_data_loss_fails_unless_lenient(run, folder_with, capsys):
    day = builders.search_page(1, builders.API_ERROR)["merged_from"]
    earlier_range = {
        name: day - timedelta(days=9) for name in ("merged_from", "merged_to")
    }
    pages = builders.search_page(1, builders.API_ERROR), builders.search_page(
        2, [], **earlier_range
    )
    command = "import-pull-requests", folder_with(
        "pages", *map(builders.as_json, pages)
    )
    assert run(*command, "--end", day.isoformat()) == 1
    assert "1 requests" in capsys.readouterr().err
    assert run(*command, "--end", day.isoformat(), "--lenient") == 0
    assert "failed_requests=1" in capsys.readouterr().out


def test_page_stream_requires_only_search_pages_table(spark, tmp_path):
    pages_df = builders.search_pages(spark, [node("a", "2024-01-01")])
    pages_df.write.parquet(str(tmp_path / "pr_search_pages.parquet"))
    options = "--file-rows", "2", "--output", str(tmp_path / "result")
    assert main(["run", "stream_pull_requests", str(tmp_path), *options]) == 0
    assert ids_of(spark.read.parquet(options[-1])) == ["a"]
