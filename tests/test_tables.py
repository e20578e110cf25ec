"""Tests for table replace, delete, append and merge operations, including interrupted jobs."""

from __future__ import annotations

import itertools

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shipmeter.errors import SchemaError
from shipmeter.periods import Period
from shipmeter.plans import maintenance
from shipmeter.plans.snapshot import Snapshot
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import Table, internal_column_name, create_database
from tests.builders import (
    Stopped,
    facts,
    make_df,
    ids_of,
    sort_rows,
    pull_request,
    collect_rows,
)
from tests.files import unreadable

STORED_ROWS = [
    pull_request("morning", "2024-01-01T10:00"),
    pull_request("last second", "2024-01-01T23:59:59"),
    pull_request("midnight", "2024-01-02T00:00"),
    pull_request("just after", "2024-01-02T00:00:00.000001"),
    pull_request("alone", "2024-02-09T12:00"),
]
ALL_IDS = sorted(row["id"] for row in STORED_ROWS)


@pytest.fixture(params=["day", "month"])
def table(request, spark, database):
    fact_table = FactTable(spark, f"{database}.pull_requests", request.param)
    fact_table.replace(facts(spark, *STORED_ROWS))
    return fact_table


def test_delete_range_removes_only_rows_within_inclusive_bounds(table):
    for _ in range(2):
        table.delete_range(Period.of("2024-01-01T23:59:59", "2024-01-02"))
        assert ids_of(table.read()) == ["alone", "just after", "morning"]


def test_delete_range_on_missing_table_is_noop(spark, database):
    missing_table = FactTable(spark, f"{database}.missing")
    missing_table.delete_range(Period.of("2024-01-01", "2024-01-02"))
    assert not missing_table.exists()


def test_empty_batch_clears_range_and_preserves_other_files(spark, table):
    january_files = {file for file in table.read().inputFiles() if "=2024-01" in file}
    table.replace_range(facts(spark), Period.of("2024-02-09", "2024-02-10"))
    assert "alone" not in ids_of(table.read())
    assert set(table.read().inputFiles()) == january_files


def test_append_does_not_restore_deleted_rows(spark, table):
    table.append(facts(spark, pull_request("appended", "2024-03-01")))
    table.delete_range(Period.of("2024-02-01", "2024-03-31"))
    table.append(
        facts(spark, pull_request("x", "2024-02-09"), pull_request("y", "2024-03-01"))
    )
    assert ids_of(table.read()) == [*ALL_IDS[1:], "x", "y"]


def test_existing_table_keeps_its_partition_grain(spark, table):
    for requested_grain in ("day", "month"):
        assert FactTable(spark, table.name, requested_grain).grain == table.grain


@pytest.mark.parametrize(
    "spoil",
    [
        lambda df: df.drop("title"),
        lambda df: df.withColumn("additions", F.lit("many")),
        lambda df: df.withColumn("author", F.col("author").dropFields("login")),
    ],
    ids=["missing column", "changed type", "missing nested field"],
)
def test_schema_mismatch_leaves_table_unchanged(spark, table, spoil):
    with pytest.raises(SchemaError):
        table.replace_range(spoil(facts(spark)), Period.of("2024-01-01", "2024-12-31"))
    assert ids_of(table.read()) == ALL_IDS


def test_failed_write_leaves_table_unchanged(spark, table):
    failing_df = table.read().withColumn(
        "title", F.raise_error("made-up failure").cast("string")
    )
    with pytest.raises(PySparkException):
        table.replace_range(
            with_new_fields(failing_df), Period.of("2024-01-01", "2024-12-31")
        )
    assert collect_rows(table.read()) == collect_rows(facts(spark, *STORED_ROWS))


def with_new_fields(df):
    reviews_col = F.col("reviews").withField("approvedCount", F.lit(2))
    return df.withColumns({"reviews": reviews_col, "is locked": F.lit(True)})


def test_new_top_level_and_nested_fields_default_to_null(spark, table):
    table.append(with_new_fields(facts(spark, pull_request("wide", "2024-01-01"))))
    old_schema_df = facts(spark, pull_request("narrow", "2024-02-09"))
    table.replace_range(old_schema_df, Period.of(end="2024-02-10"))
    result_df = table.read().filter(F.col("id").isin("morning", "narrow", "wide"))
    assert collect_rows(result_df, "id", "reviews.*", "is locked") == [
        ("morning", 1, None, None),
        ("narrow", 1, None, None),
        ("wide", 1, 2, True),
    ]


def test_append_creates_table_and_skips_empty_batch(spark, database):
    table = Table(spark, f"{database}.plain")
    table.append(make_df(spark, [], "unused int"))
    assert not table.exists()
    table.append(make_df(spark, [(1,)], "a int"))
    table.append(make_df(spark, [("x",)], "b string"))
    assert collect_rows(table.read()) == [(None, "x"), (1, None)]


def reload_with_new_fields(spark, table):
    batch = facts(
        spark, pull_request("new", "2024-01-01T23:00"), pull_request("z", "2024-01-20")
    )
    table.replace_range(
        with_new_fields(batch), Period.of("2024-01-01T12:00", "2024-02-20")
    )


def move_by_id(spark, table):
    moved_rows = [
        pull_request("alone", "2024-01-02"),
        pull_request("morning", "2024-05-01"),
    ]
    table.merge_by_id(facts(spark, *moved_rows))


@pytest.mark.parametrize(
    ("job", "expected"),
    [(reload_with_new_fields, ["morning", "new", "z"]), (move_by_id, ALL_IDS)],
)
def test_job_interrupted_at_any_step_leaves_table_readable_and_can_be_retried(
    spark, database, stop_at_statement, job, expected
):
    for step in itertools.count(1):
        table_name = f"{database}.attempt_{step}"
        FactTable(spark, table_name).replace(facts(spark, *STORED_ROWS))
        stop_at_statement(step)
        try:
            job(spark, FactTable(spark, table_name))
            break
        except Stopped:
            assert not spark.table(table_name).isEmpty()
            job(spark, FactTable(spark, table_name))
        finally:
            assert ids_of(spark.table(table_name)) == expected
    assert step > 3


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_upsert_rewrites_only_files_containing_updated_id(
    spark, database, configure, broadcast_limit
):
    def upsert(version, pr_id):
        batch = facts(spark, pull_request(pr_id, "2024-03-01", additions=version))
        order_col = internal_column_name("turn")
        table.upsert_latest(batch.withColumn(order_col, F.lit(version)), [order_col])

    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    table = FactTable(spark, f"{database}.pull_requests")
    upsert(1, "settled")
    initial_files = set(table.read().inputFiles())
    upsert(2, "edited")
    upsert(3, "edited")
    assert initial_files < set(table.read().inputFiles())
    assert collect_rows(table.read(), "id", "additions") == [
        ("edited", 3),
        ("settled", 1),
    ]


def test_indexed_upsert_reads_only_affected_partitions(spark, table):
    def upsert(*rows):
        batch = facts(spark, *rows).withColumn(internal_column_name("turn"), F.lit(1))
        table.upsert_latest(batch, [internal_column_name("turn")], file_rows=2)

    upsert(pull_request("first", "2024-03-01"))
    table.append(facts(spark, pull_request("unindexed", "2024-04-01")))
    upsert(pull_request("unindexed", "2024-03-02"))

    with unreadable(file for file in table.read().inputFiles() if "=2024-01" in file):
        upsert(pull_request("alone", "2024-05-01"))

    upserted_df = table.read().filter(F.month("mergedAt") > 1)
    assert [
        (pr_id, ts.month) for pr_id, ts in collect_rows(upserted_df, "id", "mergedAt")
    ] == [
        ("alone", 5),
        ("first", 3),
        ("unindexed", 3),
    ]
    assert table.read().columns == facts(spark).columns


def test_replaced_files_are_retained_and_listed_as_retired(spark, tmp_path):
    create_database(spark, "spaced", str(tmp_path / "it's a folder"))
    table = Table(spark, "spaced.numbers")
    table.replace(spark.range(3))
    table.replace(table.read().filter("id > 0"))
    assert collect_rows(table.read()) == [(1,), (2,)]
    (retired_folder,) = table.retired_folders()
    assert spark.read.parquet(retired_folder).count() == 3


def test_deleted_partition_is_listed_as_retired(spark, table):
    table.delete_range(Period.of("2024-02-01", "2024-02-29"))
    assert ids_of(spark.read.parquet(*table.retired_folders())) == ["alone"]


def test_retired_folders_raises_if_table_is_not_in_catalog(table):
    table.drop()
    with pytest.raises(ValueError, match="may be in use"):
        table.retired_folders()


def test_replace_rejects_managed_table(spark, database):
    spark.range(2).write.saveAsTable(f"{database}.managed")
    with pytest.raises(ValueError, match="not an external table"):
        Table(spark, f"{database}.managed").replace(spark.range(1).toDF("other"))
    assert spark.table(f"{database}.managed").count() == 2


def test_rejects_sql_injection_in_table_name(spark):
    with pytest.raises(ValueError, match="not a table name"):
        Table(spark, "teams; DROP TABLE teams")


def get_latest_candidates(rows):
    """Map each id to its rows tied for the latest merge time; any of them is a valid result."""
    by_id = {
        key: list(group) for key, group in itertools.groupby(rows, lambda row: row[0])
    }
    return {
        key: [r for r in rs if r[5] == max(r[5] for r in rs)]
        for key, rs in by_id.items()
    }


def test_deduplication_keeps_one_latest_row_per_id(spark, awkward):
    source_rows = collect_rows(Snapshot(spark, awkward).pull_requests)
    candidates = get_latest_candidates(source_rows)
    deduplicated_rows = collect_rows(
        maintenance.deduplicate_pull_requests(spark, awkward)
    )
    assert [row[0] for row in deduplicated_rows] == sorted(candidates)
    for *row, copy_count, version_count in deduplicated_rows:
        matching_rows = [repr(other) for other in source_rows if other[0] == row[0]]
        assert tuple(row) in candidates[row[0]]
        assert (copy_count, version_count) == (
            len(matching_rows),
            len(set(matching_rows)),
        )


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("grain", ["day", "month"])
def test_upsert_replaces_matching_ids_and_preserves_other_rows(spark, awkward, grain):
    snapshot = Snapshot(spark, awkward)
    target_rows = collect_rows(snapshot.pull_requests)
    candidates = get_latest_candidates(
        collect_rows(snapshot.read("pull_requests_reindex"))
    )
    merged_rows = collect_rows(maintenance.upsert_pull_requests(spark, awkward, grain))
    unchanged_rows = [row[:-1] for row in merged_rows if row[-1] == "kept"]
    assert unchanged_rows == sort_rows(
        row for row in target_rows if row[0] not in candidates
    )
    upserted_rows = [row for row in merged_rows if row[-1] != "kept"]
    assert [row[0] for row in upserted_rows] == sorted(candidates)
    for *row, action in upserted_rows:
        assert tuple(row) in candidates[row[0]]
        assert action == (
            "updated" if any(old[0] == row[0] for old in target_rows) else "inserted"
        )
