"""Tests that compare each plan with an exactly specified result against its reference SQL."""

from __future__ import annotations

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from shipmeter.errors import LoadError
from shipmeter.plans import all_plans, sql
from tests.builders import API_ERROR, pull_request, search_page, write_snapshot
from tests.comparing import assert_matches_sql

PLANS = all_plans()
STATEMENTS = sql.statements()

# This plan writes no mart when there is no valid page to import.
PLANS_REQUIRING_PAGES = {"nightly_refresh"}

EDGE_CASES_BY_DAY = "awkward by day"
PLANS_WITH_GRAIN = [
    name for name in STATEMENTS if "grain" in inspect.signature(PLANS[name]).parameters
]

CASES = [
    *(("sample", name) for name in STATEMENTS),
    *(("awkward", name) for name in STATEMENTS),
    *((EDGE_CASES_BY_DAY, name) for name in PLANS_WITH_GRAIN),
    *(("empty", name) for name in PLANS if name not in PLANS_REQUIRING_PAGES),
]


@pytest.fixture(scope="module")
def empty(tmp_path_factory):
    return write_snapshot(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="module")
def folders(data_dir, awkward, empty):
    sample_dir = str(data_dir / "sf0.001")
    return {
        "sample": sample_dir,
        "awkward": awkward,
        EDGE_CASES_BY_DAY: awkward,
        "empty": empty,
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since a plan on small tables uses few cores.

    Broadcast joins are disabled for the edge-case ("awkward") snapshot to mimic very large tables.
    """

    def run_plan(snapshot, name):
        plan_kwargs = {"grain": "day"} if snapshot == EDGE_CASES_BY_DAY else {}
        return PLANS[name](sessions[snapshot], folders[snapshot], **plan_kwargs)

    sessions = {snapshot: spark.newSession() for snapshot in folders}
    sessions["awkward"].conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    selected_cases = [
        (item.callspec.params["snapshot"], item.callspec.params["name"])
        for item in request.session.items
        if item.function is test_plan
    ]
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {case: pool.submit(run_plan, *case) for case in selected_cases}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("snapshot", "name"), CASES)
def test_plan(results, folders, snapshot, name):
    result = results[snapshot, name].result()
    if name in STATEMENTS:
        assert_matches_sql(result, STATEMENTS[name], folders[snapshot])
    else:
        assert result.isEmpty()


@pytest.mark.parametrize("name", sorted(PLANS_REQUIRING_PAGES))
def test_imports_reject_empty_archive(spark, empty, name):
    with pytest.raises(LoadError, match="no valid search page"):
        PLANS[name](spark, empty)


def test_forced_promotion_rollback_keeps_previous_validated_promotion(spark, tmp_path):
    live = [pull_request("kept", "2024-01-01")]
    staged = [*live, pull_request("found", "2024-02-01")]
    snapshot_dir = write_snapshot(
        tmp_path, {"pull_requests": live, "pull_requests_reindex": staged}
    )
    name = "guard_and_undo_promotion"
    assert_matches_sql(PLANS[name](spark, snapshot_dir), STATEMENTS[name], snapshot_dir)


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.offset(1),
        lambda df: df.withColumn("bot_count", F.col("bot_count") + 1),
        lambda df: df.withColumn("bot_share", F.col("bot_share") * 1.000001),
        lambda df: df.withColumn("bot_count", F.col("bot_count").cast("int")),
    ],
    ids=["row", "count", "fraction", "type"],
)
def test_sql_comparison_detects_mismatch(spark, awkward, spoil):
    name = "bot_share_by_repository"
    with pytest.raises(AssertionError):
        assert_matches_sql(
            spoil(PLANS[name](spark, awkward)), STATEMENTS[name], awkward
        )
