"""Tests that key index lookups are complete and streaming I/O does not grow with table size."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shipmeter.schemas import PULL_REQUESTS
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.key_index import KEY_HASH, KeyIndex, key_hash
from shipmeter.sources.tables import Table, internal_column_name
from shipmeter.streaming.batches import stream_parquet_files
from shipmeter.streaming.metrics import stream_unreleased_changes
from tests.builders import facts, pull_request, collect_rows
from tests.files import bytes_read, list_table_files


def entries(spark, start, end, step=1):
    ids = spark.range(start, end, step)
    return ids.select(
        key_hash("id"), F.floor(F.col("id") / 100).cast("string").alias("partition")
    )


@pytest.fixture(autouse=True)
def counted_reads(spark):
    """Disable Parquet vectored I/O, which Hadoop's bytes-read statistics do not count."""
    spark.conf.set("parquet.hadoop.vectored.io.enabled", "false")
    yield
    spark.conf.unset("parquet.hadoop.vectored.io.enabled")


def make_key_index(spark, database, file_rows, metadata=None):
    return KeyIndex(
        Table(spark, f"{database}.t"), metadata, entries(spark, 0, 0).schema, file_rows
    )


def found(spark, index, *range_args):
    matches_df = index.find(entries(spark, *range_args).select(KEY_HASH))
    return {partition for (partition,) in collect_rows(matches_df, "partition")}


@pytest.mark.usefixtures("no_broadcasts")
def test_index_compacts_runs_and_finds_every_key(spark, database):
    index = make_key_index(spark, database, 2000)
    for start in (0, 0, 1000, 2000, 3000, 4000, 5000):
        index.add(entries(spark, start, start + 1000))
    assert [run.rows for run in index.runs] == [5000, 1000]

    index = make_key_index(spark, database, 2000, index.note())
    assert found(spark, index, 50, 9000, 2500) == {"0", "25", "50"}
    assert found(spark, index, 4000, 7000) == set(map(str, range(40, 60)))
    assert found(spark, index, 8000, 8100) == found(spark, index, 0, 0) == set()


def test_bloom_filters_skip_most_of_candidate_file(spark, database):
    index = make_key_index(spark, database, 400_000)
    index.add(entries(spark, 0, 400_000))
    bytes_before = bytes_read(spark)
    assert found(spark, index, 399_999, 400_011) == {"3999"}
    assert bytes_read(spark) - bytes_before < 0.5 * 8 * 400_000


def test_small_upsert_bytes_read_do_not_scale_with_table_size(spark, database):
    def upsert(table, *rows):
        batch_df = facts(spark, *rows).withColumn(
            internal_column_name("turn"), F.lit(1)
        )
        table.upsert_latest(batch_df, [internal_column_name("turn")], file_rows=8000)

    def measure_bytes_read(num_months):
        table = FactTable(spark, f"{database}.of_{num_months}_months", "month")
        merge_date = F.add_months(
            F.lit("2020-01-15"), (F.col("n") % num_months).cast("int")
        )
        overrides = {
            "id": F.col("n").cast("string"),
            "mergedAt": merge_date.cast("timestamp"),
        }
        range_df = spark.range(10_000 * num_months).toDF("n")
        df = (
            facts(spark, pull_request("", "2020-01-01"))
            .crossJoin(range_df)
            .withColumns(overrides)
        )
        table.replace(df.drop("n"))
        upsert(table, pull_request("builds the index", "2020-02-02"))

        files_before = list_table_files(spark, table.name)
        bytes_before = bytes_read(spark)
        upsert(
            table, pull_request("0", "2020-02-03"), pull_request("new", "2020-02-04")
        )
        batch_bytes_read = bytes_read(spark) - bytes_before
        assert all(
            "=2020-01" in file
            for file in files_before - list_table_files(spark, table.name)
        )
        assert [
            ts.day
            for (ts,) in collect_rows(table.read().filter("id = '0'"), "mergedAt")
        ] == [3]
        return batch_bytes_read

    assert measure_bytes_read(30) < 1.3 * measure_bytes_read(3)


def test_small_batch_does_not_read_or_rewrite_state_of_other_repositories(
    spark, database, tmp_path
):
    def measure_bytes_read(num_repos):
        name = f"{database}.of_{num_repos}"
        input_dir = tmp_path / str(num_repos)

        def process_batch(batch_df):
            batch_df.write.mode("append").parquet(str(input_dir))
            stream = stream_parquet_files(spark, str(input_dir), PULL_REQUESTS)
            return stream_unreleased_changes(
                stream, name, f"{input_dir}-progress", file_rows=8000
            )

        repo_col = F.struct(F.col("n").cast("string").alias("nameWithOwner"))
        df = facts(spark, pull_request("a", "2024-01-01"))
        process_batch(
            df.crossJoin(spark.range(num_repos).toDF("n")).withColumn(
                "repository", repo_col
            )
        )
        state_table = Table(spark, f"{name}_states")
        paths_before = state_table.version().paths_in_use()
        bytes_before = bytes_read(spark)
        summary = process_batch(facts(spark, pull_request("b", "2024-01-02", repo="7")))
        batch_bytes_read = bytes_read(spark) - bytes_before
        assert (
            paths_before < state_table.version().paths_in_use()
            and not state_table.retired_folders()
        )
        assert collect_rows(
            summary.read().filter("waiting_count != 1"), "waiting_count"
        ) == [(2,)]
        return batch_bytes_read

    assert measure_bytes_read(80_000) < 1.3 * measure_bytes_read(8000)
