"""Tests for atomic, idempotent changes, the commit log, and promotion safety checks."""

from __future__ import annotations

import itertools
from datetime import date

import pytest
from pyspark.sql import functions as F

from shipmeter.errors import ConflictError
from shipmeter.ingest import promotion
from shipmeter.ingest.changes import Delete, Load, Reload, apply_change
from shipmeter.periods import Period
from shipmeter.sources import change_feed
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import PartitionedTable, open_database
from tests.builders import (
    Stopped,
    facts,
    make_df,
    ids_of,
    load_lines,
    pull_request,
    collect_rows,
)
from tests.files import list_table_files, unreadable

MONTHS = {
    "jan": "2024-01-15",
    "feb": "2024-02-15",
    "mar": "2024-03-15",
    "apr": "2024-04-15",
}


def make_merges_df(spark, **merged_at_by_id):
    return facts(spark, *itertools.starmap(pull_request, merged_at_by_id.items()))


@pytest.fixture
def table(spark, database):
    fact_table = FactTable(spark, f"{database}.pull_requests", "month")
    fact_table.replace(make_merges_df(spark, **MONTHS))
    return fact_table


@pytest.fixture
def reopened(spark, table):
    """Return a function that reopens the table by path, like a new session without a metastore."""

    def reopen():
        database = f"{table.database}_later"
        assert "pull_requests" in open_database(spark, database, table.root)
        return FactTable(spark, f"{database}.pull_requests")

    return reopen


def test_repeatedly_interrupted_queue_applies_changes_atomically_and_exactly_once(
    spark, table, stop_at_statement
):
    records = [
        pull_request("x", "2024-01-20"),
        pull_request("y", "2024-02-20"),
        {"id": "z"},
    ]
    load = Load(load_lines(spark, records, ["not JSON"]))
    reload = Reload(
        make_merges_df(spark, new="2024-03-20"), Period.of("2024-03-01", "2024-04-30")
    )
    queue = [
        ("a", load),
        ("b", Delete(Period.of("2024-01-18", "2024-02-18"))),
        ("a", load),
    ]
    queue += [("c", reload), ("d", load), queue[1]]
    valid_states = [
        "apr feb jan mar",
        "apr feb jan mar x y z",
        "apr jan mar y z",
        "jan new y z",
        "jan new x y y z z",
    ]

    observed = []
    for step in itertools.count(2):
        stop_at_statement(step)
        try:
            results = [
                apply_change(*entry, FactTable(spark, table.name)) for entry in queue
            ]
            break
        except Stopped:
            continue
        finally:
            observed.append(
                valid_states.index(
                    " ".join(ids_of(spark.sql(f"SELECT * FROM {table.name}")))
                )
            )
    assert observed == sorted(observed) and observed[-1] == 4 and len(set(observed)) > 3
    assert [result.version for result in results] == [2, 3, 2, 4, 5, 3]


def test_change_is_atomic_when_interrupted_at_any_statement(
    spark, table, stop_at_statement
):
    full_year = Period.of("2024-01-01", "2024-12-31")
    for step in itertools.count(1):
        old_ids = ids_of(table.read())
        batch_df = make_merges_df(
            spark, **{f"{name}{step}": merged_at for name, merged_at in MONTHS.items()}
        )
        stop_at_statement(step)
        try:
            apply_change(f"reload {step}", Reload(batch_df, full_year), table)
            break
        except Stopped:
            assert ids_of(spark.table(table.name)) in (old_ids, ids_of(batch_df))
            apply_change(f"reload {step}", Reload(batch_df, full_year), table)
            assert ids_of(spark.table(table.name)) == ids_of(batch_df)
    assert step > 3


def test_applied_change_ids_persist_across_sessions_until_table_is_dropped(
    spark, table, reopened
):
    load = Load(load_lines(spark, [pull_request("x", "2024-01-20")], ["{"]))
    old_files = list_table_files(spark, table.name)
    result = apply_change("first/load", load, table)
    assert result.applied and collect_rows(result.rejected_files, "file_id") == [(2,)]
    assert old_files < list_table_files(spark, table.name)

    reopened_table = reopened()
    assert not apply_change("first/load", load, reopened_table).applied
    assert ids_of(spark.table(reopened_table.name)) == [*sorted(MONTHS), "x"]
    reopened_table.drop()
    assert apply_change("first/load", load, reopened_table).applied
    assert ids_of(reopened_table.read()) == ["x"]


def test_delete_on_missing_table_is_recorded_as_applied(spark, database):
    table = FactTable(spark, f"{database}.pull_requests")
    delete = Delete(Period.of("2024-01-01", "2024-01-31"))
    apply_change("early", delete, table)
    table.append(make_merges_df(spark, jan=MONTHS["jan"]))
    assert not apply_change("early", delete, table).applied
    assert ids_of(table.read()) == ["jan"]


def test_commit_log_reports_changed_days_excluding_compaction(spark, table):
    initial_bookmark = table.version().bookmark
    table.delete_range(Period.of("2024-03-15", "2024-03-16"))
    delete_bookmark = table.version().bookmark
    table.append(make_merges_df(spark, more="2024-02-01"))
    append_bookmark = table.version().bookmark
    table.compact(max_parts=1)

    february = Period.of("2024-02-01", "2024-02-29").days()
    assert table.days_changed_since(initial_bookmark) == {
        *february,
        date(2024, 3, 15),
        date(2024, 3, 16),
    }
    assert table.days_changed_since(delete_bookmark) == february
    assert table.days_changed_since(append_bookmark) == set()
    assert table.days_changed_since("another table:1") is None
    assert len(list_table_files(spark, table.name)) == 3
    assert ids_of(table.read()) == ["apr", "feb", "jan", "more"]
    operations = [version.change.operation for version in table.history()]
    assert operations == ["compact", "append", "delete range", "replace"]


def test_change_feed_computes_net_changes_from_changed_files_only(spark, table):
    initial_rows = collect_rows(table.read())
    batch_df = make_merges_df(spark, feb="2024-02-16", new="2024-01-25")
    table.replace_range(batch_df, Period.of("2024-01-20", "2024-03-20"))
    table.append(
        make_merges_df(spark, new="2024-01-25").withColumn(
            "locked", F.lit(None).cast("boolean")
        )
    )
    with unreadable(
        file for file in list_table_files(spark, table.name) if "=2024-04" in file
    ):
        changes = collect_rows(change_feed.changed_pull_requests(table, 1))
    assert changes == [
        ("feb", "edited", 1, 1),
        ("mar", "removed", 1, 0),
        ("new", "added", 0, 2),
    ]
    assert collect_rows(change_feed.changed_rows(table, 3, 2), "id", "copies") == [
        ("new", -1)
    ]
    assert collect_rows(change_feed.read_at_version(table, 1)) == initial_rows
    with pytest.raises(ValueError, match="no version 4"):
        change_feed.read_at_version(table, 4)


def test_time_travel_includes_visible_partition_column(spark, database):
    table = PartitionedTable(spark, f"{database}.labelled", "kind")
    table.replace(make_df(spark, [(1, "a"), (2, "b")], "n long, kind string"))
    table.replace_partitions(make_df(spark, [(3, "b")], "n long, kind string"))
    assert collect_rows(change_feed.read_at_version(table, 1)) == [(1, "a"), (2, "b")]


def test_promotion_is_rejected_only_when_distinct_id_loss_exceeds_threshold(
    spark, table
):
    table.append(make_merges_df(spark, jan="2024-01-16"))
    staged_df = make_merges_df(
        spark, JAN="2024-01-15", feb="2024-02-01", mar="2024-03-01", apr="2024-04-01"
    )
    table.staging().replace(staged_df)
    version = table.version()
    report = promotion.promote_rebuild(table, max_lost_share=0.2)
    assert report == promotion.PromotionReport("refused", 4, 4, 1, 0.25)
    assert table.version() == version
    assert promotion.promote_rebuild(table, max_lost_share=0.25).outcome == "promoted"
    assert collect_rows(table.read()) == collect_rows(staged_df)


def test_promotion_is_zero_copy_and_can_be_rolled_back_in_new_session(
    spark, table, reopened
):
    staging = table.staging()
    initial_rows = collect_rows(table.read())
    staging.replace(
        make_merges_df(spark, only="2024-02-01").withColumn("locked", F.lit(True))
    )
    for _ in range(2):
        assert (
            promotion.promote_rebuild(table, max_lost_share=0, force=True).outcome
            == "forced"
        )
    assert list_table_files(spark, table.name) == list_table_files(spark, staging.name)

    staging.replace(make_merges_df(spark, next="2024-05-01"))
    assert staging.retired_folders() == []
    assert not any("=" in folder for folder in table.retired_folders())
    reopened_table = reopened()
    assert promotion.undo_promotion(reopened_table) and not promotion.undo_promotion(
        reopened_table
    )
    assert collect_rows(spark.table(reopened_table.name)) == initial_rows
    assert len(reopened_table.staging().retired_folders()) == 1


@pytest.mark.parametrize("staged_grain", ["month", "day"])
def test_range_rollback_preserves_later_writes_and_raises_on_conflict(
    spark, table, staged_grain
):
    merge_times = {"outside": "2024-01-02", "edge": "2024-01-30", "inner": "2024-02-02"}
    FactTable(spark, table.staging().name, staged_grain).replace(
        make_merges_df(spark, **merge_times)
    )
    period = Period.of("2024-01-20", "2024-03-20")
    promotion.promote_rebuild(table, period)
    assert ids_of(table.read()) == ["apr", "edge", "inner", "jan"]
    table.append(make_merges_df(spark, june="2024-06-01"))
    promotion.undo_promotion(table)
    assert ids_of(table.read()) == ["apr", "feb", "jan", "june", "mar"]

    promotion.promote_rebuild(table, period)
    table.append(make_merges_df(spark, late="2024-02-03"))
    with pytest.raises(ConflictError, match="2024-02-01"):
        promotion.undo_promotion(table)


def test_rebuild_metrics_are_collected_during_write(spark, table):
    complete_pr = pull_request("a", "2024-01-02", "2024-01-01")
    pr_without_author = pull_request("b", "2024-03-04", author=None)
    promotion.stage_rebuild(facts(spark, complete_pr, pr_without_author), table)
    with unreadable(list_table_files(spark, table.staging().name)):
        report = promotion.inspect_rebuild(table)
    assert (report.staged_rows, report.live_rows) == (2, 4)
    assert list(report.observed.values()) == [2, "2024-01-02", "2024-03-04", 1, 1]
    table.staging().append(make_merges_df(spark, c="2024-01-01"))
    assert promotion.inspect_rebuild(table).staged_rows == 3
