"""Tests that clustering by repository preserves rows and reduces I/O for team-filtered reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipmeter.cli import main
from shipmeter.operators.teams import build_ownership_prefilter
from shipmeter.periods import Period
from shipmeter.schemas import REPOSITORY
from shipmeter.sources.fact_table import FactTable
from tests.builders import facts, make_df, ids_of, pull_request, collect_rows
from tests.files import bytes_read


@pytest.fixture
def table(spark, database):
    return FactTable(spark, f"{database}.pull_requests")


@pytest.fixture
def counted_row_groups(spark):
    """Simulate a large table with small row groups. Disable vectored reads, which Hadoop does not count."""
    settings = {
        "parquet.block.row.count.limit": 4000,
        "parquet.hadoop.vectored.io.enabled": False,
    }
    for key, value in settings.items():
        spark.conf.set(key, value)
    yield
    for key in settings:
        spark.conf.unset(key)


def make_owners_df(spark, *repositories):
    return make_df(spark, zip(repositories), f"{REPOSITORY} string")


def test_clustering_preserves_rows_and_skips_clustered_partitions(spark, table):
    duplicate = pull_request("a", "2024-01-01", repo="web")
    table.replace(
        facts(
            spark,
            duplicate,
            duplicate,
            *(pull_request("b", f"2024-01-0{n}") for n in "123"),
        )
    )
    initial_rows = collect_rows(table.read())
    bookmark = table.version().bookmark
    assert table.cluster(Period.of("2024-01-03", "2024-01-09")) == {"2024-01-03"}
    assert main(["cluster", "--database", table.database]) == 0
    assert table.cluster() == table.days_changed_since(bookmark) == set()
    assert collect_rows(table.read()) == initial_rows

    table.append(facts(spark, pull_request("late", "2024-01-02")))
    assert table.cluster() == {"2024-01-02"}
    assert len(table.version().parts) == 3


def test_promotion_can_be_rolled_back_after_clustering(spark, table):
    table.replace(facts(spark, pull_request("old", "2024-01-01")))
    table.staging().replace(facts(spark, pull_request("staged", "2024-01-01")))
    table.promote()
    table.append(facts(spark, pull_request("later", "2024-02-01")))
    table.cluster()
    assert table.undo_promotion()
    assert ids_of(table.read()) == ["later", "old"]


@pytest.mark.usefixtures("counted_row_groups")
@pytest.mark.parametrize("others", [0, 20], ids=["short list", "long list"])
def test_clustering_reduces_bytes_read_for_repository_filter(spark, table, others):
    def measure_bytes_read():
        bytes_before = bytes_read(spark)
        assert len(collect_rows(table.read().filter(ownership_filter))) == 800
        return bytes_read(spark) - bytes_before

    repo_name = (F.col("n") % 1000).cast("string").alias("nameWithOwner")
    column_overrides = {
        "id": F.md5(F.col("n").cast("string")),
        "repository": F.struct(repo_name),
    }
    facts_df = facts(spark, pull_request("", "2024-01-01")).crossJoin(
        spark.range(400_000).toDF("n")
    )
    table.replace(facts_df.withColumns(column_overrides).drop("n"))
    ownership_filter = build_ownership_prefilter(
        make_owners_df(spark, "123", "876", *(f"{n} gone" for n in range(others)))
    )
    unclustered_bytes = measure_bytes_read()
    table.cluster()
    assert measure_bytes_read() < unclustered_bytes / 5


def test_ownership_prefilter_never_drops_owned_rows(spark):
    facts_df = facts(
        spark, *(pull_request(name, "2024-01-01", repo=name) for name in "abc")
    )
    owners_df = make_owners_df(spark, "a", "a", None, "b")
    assert ids_of(facts_df.filter(build_ownership_prefilter(owners_df, at_most=2))) == [
        "a",
        "b",
    ]
    assert ids_of(facts_df.filter(build_ownership_prefilter(owners_df, at_most=1))) == [
        "a",
        "b",
        "c",
    ]
    assert (
        ids_of(facts_df.filter(build_ownership_prefilter(make_owners_df(spark)))) == []
    )
