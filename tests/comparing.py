"""Compare Spark and DuckDB results by column names, types and rows, ignoring row order."""

from __future__ import annotations

from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from shipmeter.plans.snapshot import TABLES


def connect(snapshot_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each snapshot table."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(snapshot_dir, f"{name}.parquet")
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def assert_matches_sql(result: DataFrame, query: str, snapshot_dir: str) -> None:
    """Assert that `result` matches the output of running `query` on the snapshot in DuckDB."""
    with connect(snapshot_dir) as connection:
        expected = connection.sql(query).to_arrow_table()
    assert (
        result.schema.simpleString()
        == from_arrow_schema(expected.schema).simpleString()
    )
    actual = result.toArrow()
    assert actual.num_rows == expected.num_rows
    for (exact, floats), (expected_exact, expected_floats) in zip(
        _rows(actual), _rows(expected)
    ):
        assert exact == expected_exact
        if floats != expected_floats:
            assert floats == pytest.approx(expected_floats, rel=1e-9, abs=1e-9), exact


def _rows(table: pa.Table) -> list[tuple[str, tuple]]:
    """Return sorted rows as (repr of non-float values, tuple of float values) pairs."""
    exact_cols = []
    float_cols = [[0.0] * table.num_rows]
    for column in table.columns:
        if pa.types.is_timestamp(column.type):
            column = column.cast(pa.int64())
        (float_cols if pa.types.is_floating(column.type) else exact_cols).append(
            column.to_pylist()
        )
    rows = zip(map(repr, zip(*exact_cols)), zip(*float_cols))
    return sorted(rows, key=lambda row: (row[0], [(n is None, n) for n in row[1]]))
