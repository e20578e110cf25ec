"""Bulk load newline-delimited JSON, accepting or rejecting each file as a whole.

Each job writes a report of the rejected files, with the first invalid line of each, to the
`<target>_rejected` table and returns that report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from shipmeter.operators.versions import latest_per_key
from shipmeter.schemas import PULL_REQUEST_COLUMNS, PULL_REQUESTS
from shipmeter.session import checkpoint
from shipmeter.sources import ndjson
from shipmeter.sources.inference import discover_schema
from shipmeter.sources.tables import Table, reject_reserved_names


def load_ndjson(
    lines: DataFrame, table: Table, schema: StructType | None = PULL_REQUESTS
) -> DataFrame:
    """Overwrite `table` with the contents of load files, keeping each row's `file_id`.

    Fields not in `schema` are ignored. With `schema=None`, the schema is inferred from the files.
    """
    accepted_lines, rejected_files = _validate_files(
        lines, table, schema or StructType()
    )
    schema = schema or discover_schema(accepted_lines, StructType())
    reject_reserved_names(schema)
    table.replace(ndjson.to_typed_rows(accepted_lines, schema, "file_id"))
    return rejected_files


def append_ndjson(
    lines: DataFrame, table: Table, change_id: str | None = None
) -> DataFrame:
    """Append load files to the pull request `table`, at most once per `change_id`."""
    accepted_lines, rejected_files = _validate_files(lines, table, PULL_REQUESTS)
    table.append(ndjson.to_typed_rows(accepted_lines, PULL_REQUESTS), change_id)
    return rejected_files


def append_with_new_fields(
    lines: DataFrame, table: Table, change_id: str | None = None
) -> DataFrame:
    """Append like `append_ndjson`, evolving the table schema to include any new fields.

    Files are validated against the table's current schema, so they cannot change a column's type.
    Existing data files are not rewritten; their rows read as null in the new fields.
    """
    current_schema = table.read().schema if table.exists() else PULL_REQUESTS
    accepted_lines, rejected_files = _validate_files(lines, table, current_schema)
    schema = discover_schema(accepted_lines, current_schema)
    reject_reserved_names(schema)
    table.append(ndjson.to_typed_rows(accepted_lines, schema), change_id)
    return rejected_files


def append_missing_ids(lines: DataFrame, table: Table) -> DataFrame:
    """Append the merged pull requests from load files whose ids are not yet in `table`.

    Rows are deduplicated by id, keeping the last line in the file with the highest `file_id`. The
    operation is idempotent.
    """
    accepted_lines, rejected_files = _validate_files(lines, table, PULL_REQUESTS)
    order_cols = [
        name
        for name in ("file_id", "line_no", "block", "serial")
        if name in lines.columns
    ]
    rows = ndjson.to_typed_rows(accepted_lines, PULL_REQUESTS, *order_cols).dropna(
        subset=["id", "mergedAt"]
    )
    new_rows = latest_per_key(rows, ["id"], order_cols)
    if table.exists():
        new_rows = new_rows.join(
            table.read().select("id").distinct(), "id", "left_anti"
        )
    table.append(checkpoint(new_rows.select(*PULL_REQUEST_COLUMNS)))
    return rejected_files


def _validate_files(
    lines: DataFrame, table: Table, schema: StructType
) -> tuple[DataFrame, DataFrame]:
    report_table = Table(table.spark, f"{table.name}_rejected")
    report_table.replace(ndjson.rejected_files(lines, schema))
    rejected_files = report_table.read()
    return ndjson.exclude_files(lines, rejected_files), rejected_files
