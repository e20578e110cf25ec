"""Tests for loading and exporting newline-delimited JSON. The invalid lines are synthetic."""

from __future__ import annotations

import pytest

from shipmeter.errors import SchemaError
from shipmeter.ingest.load_files import append_with_new_fields, load_ndjson
from shipmeter.periods import to_instant
from shipmeter.plans.snapshot import Snapshot
from shipmeter.schemas import PULL_REQUESTS
from shipmeter.sources import inference, ndjson
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import Table
from tests.builders import ids_of, load_lines, collect_rows


@pytest.fixture
def table(spark, database):
    return FactTable(spark, f"{database}.pull_requests", "month")


def test_export_and_load_round_trip(spark, awkward, table, tmp_path):
    original_df = Snapshot(spark, awkward).pull_requests
    export_dir = str(tmp_path / "export")
    ndjson.write_ndjson(original_df, export_dir)
    assert append_with_new_fields(
        ndjson.read_load_files(spark, export_dir), table
    ).isEmpty()
    assert collect_rows(table.read()) == collect_rows(original_df)


def test_invalid_line_number_is_preserved_across_part_files_and_splits(
    spark, configure, monkeypatch, tmp_path
):
    monkeypatch.setattr(ndjson, "_LINES_PER_PART", 25)
    configure("spark.sql.files.maxPartitionBytes", "100")
    valid = [{"number": n} if n % 7 else "" for n in range(1, 300)]
    lines_df = load_lines(
        spark, [*valid[:269], "bad", *valid[269:], "worse"], valid[:30], ["bad"]
    )
    ndjson.write_load_files(lines_df, str(tmp_path / "files"))
    loaded_df = ndjson.read_load_files(spark, str(tmp_path / "files"))
    assert loaded_df.select("file_path").distinct().count() > 12
    assert collect_rows(loaded_df, "file_id", "line") == collect_rows(
        lines_df, "file_id", "line"
    )
    rejected_df = ndjson.rejected_files(loaded_df, PULL_REQUESTS)
    assert collect_rows(rejected_df, "file_id", "bad_lines", "line_no") == [
        (1, 2, 270),
        (3, 1, 1),
    ]


def test_file_with_invalid_line_is_fully_rejected_and_reported(spark, database):
    lines_df = load_lines(
        spark,
        [{"id": "a"}, "", {"id": "a", "unknown": [1]}],
        [{"id": "b"}, {"additions": "9"}, '{"id":'],
        ['{"id":"c","id":"d"}', '{"id":"e","x":1,"x":2}'],
        [{"author": {"login": 7}}],
    )
    table = Table(spark, f"{database}.loaded")
    rejected_df = load_ndjson(lines_df, table)
    assert ids_of(table.read()) == ["a", "a", "d", "e"]
    assert collect_rows(rejected_df, "file_id", "bad_lines", "line_no", "problem") == [
        (2, 2, 2, "additions is not bigint"),
        (4, 1, 1, "author is not struct<login:string,typename:string>"),
    ]


def test_timestamp_without_offset_is_loaded_as_utc(spark, table):
    append_with_new_fields(
        load_lines(spark, [{"mergedAt": "2024-01-01T23:00:00"}]), table
    )
    assert collect_rows(table.read(), "mergedAt") == [
        (to_instant("2024-01-01T23:00Z"),)
    ]


def test_load_can_infer_full_schema(spark, database):
    table = Table(spark, f"{database}.loaded")
    records = [
        {"runs": [{"at": "2024-01-01T09:00:00+09:00"}], "a.b": 1},
        {"a.b": 0.5, "z": None},
    ]
    load_ndjson(load_lines(spark, records), table, schema=None)
    assert table.read().columns == ["file_id", "a.b", "runs"]
    assert collect_rows(table.read()) == [
        (1, 0.5, None),
        (1, 1.0, [{"at": to_instant("2024-01-01")}]),
    ]


def test_field_types_are_inferred_from_json_literals(spark):
    lines = [
        '{"whole":-9223372036854775808,"huge":9223372036854775808,"point":1.0,"power":1e2}',
        '{"mixed":1,"day":"2024-01-01","deep":[[{"x":{"y":[true,false]}}]],"Whole":"1"}',
        '{"mixed":true,"day":"2024-01-01T00:00:00Z","deep":3,"none":null,"empty":{"a":[]}}',
    ]
    fields_df = inference.infer_file_fields(load_lines(spark, lines))
    assert collect_rows(fields_df, "path", "field_type", "line_count") == [
        ("Whole", "string", 1),
        ("day", "string", 2),
        ("deep", "bigint", 1),
        ("deep[][].x.y[]", "boolean", 1),
        ("huge", "double", 1),
        ("mixed", "string", 2),
        ("point", "double", 1),
        ("power", "double", 1),
        ("whole", "bigint", 1),
    ]


def test_lines_are_counted_once_per_path_even_with_duplicate_keys(spark):
    lines = [
        '{"a.b":1,"a":{"b":2}}',
        '{"a":{"b":3},"x":1,"x":"last"}',
        '{"c[]":1,"c":[1,2]}',
        "{}",
    ]
    fields_df = inference.infer_file_fields(load_lines(spark, lines))
    assert collect_rows(fields_df, "path", "field_type", "line_count") == [
        ("a.b", "bigint", 2),
        ("c[]", "bigint", 1),
        ("x", "string", 1),
    ]


def test_schema_discovery_has_no_field_limit(spark):
    lines_df = load_lines(spark, [{f"field{i}": i for i in range(10_001)}])
    assert len(inference.discover_schema(lines_df, PULL_REQUESTS)) == 10_001 + len(
        PULL_REQUESTS
    )


def test_new_fields_do_not_collide_with_partition_column(spark, table):
    append_with_new_fields(
        load_lines(spark, [{"merge_month": "sprint 7", "month": 7}]), table
    )
    assert collect_rows(table.read(), "merge_month", "month") == [("sprint 7", 7)]


MIXED_TYPE_CASES = {
    "number and text": [{"new": 1}, {"new": "one"}],
    "number and object": [{"new": 1}, {"new": {"a": 1}}],
    "empty object and text": [{"s": {}}, {"s": "x"}],
    "empty list and number": [{"n": []}, {"n": 1}],
    "object of nulls and number": [{"n": {"k": None}}, {"n": 1}],
    "deep empty list and object": [
        {"a": {"b": {"c": []}}},
        {"a": {"b": {"c": {"d": 1}}}},
    ],
    "same name but for case": [{"Title": "x"}],
    "reserved name": [{"shipmeter_month": "x"}],
}


@pytest.mark.parametrize("records", MIXED_TYPE_CASES.values(), ids=MIXED_TYPE_CASES)
def test_new_field_with_type_or_name_conflict_fails_load(spark, table, records):
    with pytest.raises(SchemaError):
        append_with_new_fields(load_lines(spark, records), table)
    assert not table.exists()


def test_added_field_type_is_enforced_on_later_loads(spark, table):
    append_with_new_fields(load_lines(spark, [{"id": "a", "risk-score": 0.5}]), table)
    next_batch_df = load_lines(
        spark, [{"id": "b", "risk-score": 2}], [{"risk-score": "high", "more": 1}]
    )
    assert collect_rows(append_with_new_fields(next_batch_df, table), "file_id") == [
        (2,)
    ]
    assert collect_rows(table.read(), "id", "risk-score") == [("a", 0.5), ("b", 2.0)]
    assert "more" not in table.read().columns
