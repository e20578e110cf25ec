"""Tests of the marts' physical plans, covering problems that results on small tables would hide."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from shipmeter.marts import deploys, lead_time
from shipmeter.periods import Period
from shipmeter.plans import analytics
from shipmeter.plans.defaults import TODAY
from shipmeter.plans.snapshot import Snapshot
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.pages import is_valid, parse_search_pages, pull_request_rows
from tests.builders import facts, ids_of, pull_request

MARTS = {
    "history": lambda data: lead_time.process_time_history(data.pull_requests),
    "detail": lambda data: lead_time.process_time_by_team_name(
        data.pull_requests, data.relation
    ),
    "team history": lambda data: lead_time.process_time_history_by_team_name(
        data.pull_requests, data.relation
    ),
    "deploys": lambda data: deploys.deploy_count(data.pull_requests, TODAY),
    "team deploys": lambda data: deploys.deploy_count_by_team_name(
        data.pull_requests, data.relation, TODAY
    ),
}


@pytest.fixture
def data(spark, awkward):
    return Snapshot(spark, awkward)


@pytest.fixture
def explained(data, monkeypatch, capsys):
    """Return a callable that captures the physical plans of a result and its checkpoints."""
    df_class = type(data.pull_requests)
    original_checkpoint = df_class.checkpoint

    def explain_and_checkpoint(df: DataFrame) -> DataFrame:
        df.explain("formatted")
        return original_checkpoint(df)

    def capture_plans(df: DataFrame) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    monkeypatch.setattr(df_class, "checkpoint", explain_and_checkpoint)
    return capture_plans


@pytest.mark.parametrize("name", MARTS)
def test_marts_avoid_cross_joins_and_python_udfs(data, explained, name):
    plan = explained(MARTS[name](data))
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|Arrow", plan)


def test_process_time_history_prunes_columns_and_pushes_down_filters(data, explained):
    plan = explained(MARTS["history"](data))
    schema = "struct<author:struct<typename:string>,mergedAt:timestamp,firstCommittedAt:timestamp>"
    assert re.findall(r"ReadSchema: (.*)", plan) == [schema, schema]
    assert "Not(EqualTo(author.typename,Bot))" in plan
    assert "percentile" not in plan


@pytest.mark.usefixtures("no_broadcasts")
def test_uses_salted_join_when_bridge_is_too_large_to_broadcast(data, explained):
    plan = explained(MARTS["detail"](data))
    assert re.search(
        r"SortMergeJoin\nLeft keys \[2\]: \[repositoryNameWithOwner#\d+, _salt", plan
    )


@pytest.mark.usefixtures("no_broadcasts")
def test_semi_join_filters_unowned_facts_before_shuffle(data, explained):
    plan = explained(MARTS["detail"](data)).rpartition("== Physical Plan ==")[2]
    assert re.search(
        r"SortMergeJoin.*?- Exchange.*?BroadcastHashJoin LeftSemi", plan, re.DOTALL
    )


def test_time_range_filter_is_pushed_down(spark, awkward, explained):
    plan = explained(analytics.organisation_merges_between(spark, awkward))
    assert "GreaterThanOrEqual(mergedAt," in plan
    assert "StringStartsWith(repository.nameWithOwner," in plan


def test_read_around_prunes_partitions(spark, data, database, explained):
    table = FactTable(spark, f"{database}.pull_requests", "month")
    table.replace(data.pull_requests)
    plan = explained(table.read_around(Period.of("2024-07-02", "2024-07-05").days()))
    assert re.search(r"PartitionFilters: .*\(shipmeter_month#\d+ = 2024-07-01\)", plan)


@pytest.mark.parametrize(
    ("grain", "first"), [("day", "2024-07-02"), ("month", "2024-07-01")]
)
def test_range_reads_prune_partitions_in_python_and_sql(
    spark, database, explained, grain, first
):
    table = FactTable(spark, f"{database}.pull_requests", grain)
    merge_times = (
        "06-30T12:00",
        "07-02T00:30",
        "07-02T02:00",
        "08-01T00:00",
        "09-01T00:00",
    )
    table.replace(
        facts(spark, *(pull_request(time, f"2024-{time}") for time in merge_times))
    )
    table.append(
        facts(spark, pull_request("wider", "2024-07-09")).selectExpr("*", "1 AS added")
    )
    bounds = {"first": "2024-07-02T01:00:00Z", "last": "2024-08-01T00:00:00Z"}
    reader_session = spark.newSession()
    reader_session.catalog.setCurrentDatabase(database)
    sql_df = reader_session.sql(
        "SELECT * FROM pull_requests_between(:first, :last)", bounds
    )
    column = rf"shipmeter_{grain}#\d+"
    pruning_pattern = (
        rf"PartitionFilters: .*\({column} >= {first}\), \({column} <= 2024-08-01\)"
    )
    for df in (sql_df, table.between(Period.of(*bounds.values()))):
        assert re.search(pruning_pattern, explained(df))
        assert df.columns == table.read().columns
        assert ids_of(df) == ["07-02T02:00", "08-01T00:00", "wider"]


def test_top_n_applies_partial_limit_before_shuffle(spark, awkward, explained):
    assert "row_number(), 10, Partial" in explained(
        analytics.slowest_pull_requests(spark, awkward)
    )


def test_filtering_pages_does_not_reparse_json(data, explained):
    valid_df = parse_search_pages(data.read("pr_search_pages")).where(is_valid())
    plan = explained(pull_request_rows(valid_df).where("mergedAt IS NOT NULL"))
    assert plan.count("from_json(StructField(parts") == 1
