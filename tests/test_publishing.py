"""Tests for mart publishing, the nightly job, and incremental mart refreshes."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shipmeter.errors import LoadError
from shipmeter.marts import publish
from shipmeter.marts.lead_time import process_time_history
from shipmeter.marts.refresh import refresh_after_reload
from shipmeter.nightly import nightly_refresh
from shipmeter.operators.teams import teams_to_show
from shipmeter.periods import Period
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import Table
from tests import builders
from tests.builders import (
    API_ERROR,
    Stopped,
    facts,
    node,
    pull_request,
    collect_rows,
    team,
)


@pytest.fixture
def run_night(spark, database):
    Table(spark, f"{database}.teams_to_show").replace(
        teams_to_show(spark, ["alpha", "beta"])
    )

    def run(team_name, search_body):
        nightly_refresh(
            builders.search_pages(spark, search_body),
            builders.team_pages(spark, ("2024-01-01", [team(team_name, "acme/api")])),
            database,
            database,
            today=date(2024, 1, 2),
        )

    return run


def read_published_counts(spark, database):
    mart_name = f"{database}.deploy_count_by_team_name"
    return collect_rows(spark.sql(f"SELECT teamName, deploy_count FROM {mart_name}"))


def test_failed_import_leaves_marts_unchanged(spark, database, run_night):
    run_night("alpha", [node("a", "2024-01-02", title="Release 1")])
    with pytest.raises(LoadError):
        run_night("beta", API_ERROR)
    assert read_published_counts(spark, database) == [("alpha", 1)]


@pytest.mark.parametrize("step", [4, 9, 15], ids=["teams", "pull requests", "marts"])
def test_interrupted_nightly_job_can_be_rerun(
    spark, database, run_night, stop_at_statement, step
):
    release_nodes = [node("a", "2024-01-02", title="Release 1")]
    stop_at_statement(step)
    with pytest.raises(Stopped):
        run_night("alpha", release_nodes)
    run_night("alpha", release_nodes)
    assert read_published_counts(spark, database) == [("alpha", 1)]
    counts = collect_rows(
        publish.describe_outputs(spark, database), "output_name", "row_count"
    )
    assert dict(counts) == dict.fromkeys(publish.OUTPUTS, 1)


def make_merged_pull_requests(spark, *days):
    return facts(
        spark, *(pull_request(day, f"2024-{day}", "2023-12-01") for day in days)
    )


@pytest.fixture
def stored(spark, database):
    table = FactTable(spark, f"{database}.pull_requests")
    bot_pr = pull_request(
        "bot", "2024-09-01", author={"login": "tidy", "typename": "Bot"}
    )
    table.replace(
        make_merged_pull_requests(spark, "01-01", "01-20", "04-01", "06-01").union(
            facts(spark, bot_pr)
        )
    )
    mart = Table(spark, f"{database}.process_time_history")
    mart.replace(process_time_history(table.read()))
    return table, mart


@pytest.mark.parametrize(
    ("first", "last", "days"),
    [
        ("01-10", "04-10", ["01-11", "02-15"]),
        ("05-20", "06-10", []),
        ("08-01", "08-05", ["08-02"]),
        ("01-01", "12-31", []),
    ],
    ids=["middle changes", "end moves back", "end moves on", "nothing is left"],
)
def test_incremental_refresh_matches_full_rebuild(spark, stored, first, last, days):
    table, mart = stored
    period = Period.of(f"2024-{first}", f"2024-{last}")
    table.replace_range(make_merged_pull_requests(spark, *days), period)
    expected = collect_rows(process_time_history(table.read()))
    for _ in range(2):
        refresh_after_reload(mart, table, period)
        assert collect_rows(mart.read()) == expected


def test_refresh_recomputes_only_affected_dates(stored):
    table, mart = stored
    mart.replace(mart.read().withColumn("pr_count", F.lit(-1).cast("long")))
    refresh_after_reload(mart, table, Period.of("2024-04-01", "2024-04-01"))
    recomputed = {
        day for day, count in collect_rows(mart.read(), "date", "pr_count") if count > 0
    }
    assert recomputed == Period.of("2024-04-01", "2024-04-29").days()
