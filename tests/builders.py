"""Test data builders. All names, titles and responses here are synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shipmeter import schemas
from shipmeter.periods import Moment, to_instant
from shipmeter.plans.snapshot import TABLES

Record = dict[str, Any]

API_ERROR = '{"errors":[{"message":"made-up failure"}]}'

_RUN_IDS = itertools.count(1)


class Stopped(Exception):
    """Raised to simulate a job being killed."""


def make_df(spark: SparkSession, rows: Iterable, schema: StructType | str) -> DataFrame:
    """Create a DataFrame from dicts or tuples."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.createDataFrame(_to_arrow_table(rows, schema), schema)


def _to_arrow_table(rows: Iterable, schema: StructType) -> pa.Table:
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def collect_rows(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (default: all) as sorted tuples with timestamps in UTC."""
    table = (result.select(*columns) if columns else result).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort tuples in ascending order, nulls first."""

    def sort_key(value: Any) -> tuple:
        return value is not None, (
            repr(value) if isinstance(value, dict | list) else value
        )

    return sorted(rows, key=lambda row: [sort_key(value) for value in row])


def ids_of(result: DataFrame) -> list[str]:
    """The sorted ids of some pull requests, repeats included."""
    return [row[0] for row in collect_rows(result, "id")]


def write_snapshot(snapshot_dir: Path, tables: Mapping[str, Iterable]) -> str:
    """Write a Parquet snapshot, using empty tables for any missing from `tables`."""
    for name, schema in TABLES.items():
        pq.write_table(
            _to_arrow_table(tables.get(name, []), schema),
            snapshot_dir / f"{name}.parquet",
        )
    return str(snapshot_dir)


def pull_request(
    name: str,
    merged: Moment,
    committed: Moment | None = None,
    repo: str = "acme/api",
    **fields: Any,
) -> Record:
    """Build a fact table row, by default a human-authored, non-release PR into `main`."""
    return {
        "id": name,
        "title": "Change",
        "author": {"login": "sam", "typename": "User"},
        "url": f"https://example.com/{name}",
        "createdAt": to_instant(committed or merged),
        "mergedAt": to_instant(merged),
        "additions": 3,
        "deletions": 1,
        "firstCommittedAt": to_instant(committed) if committed else None,
        "number": 1,
        "repository": {"nameWithOwner": repo},
        "baseRefName": "main",
        "headRefName": "topic",
        "reviews": {"totalCount": 1},
        "labelNames": [],
        **fields,
    }


def facts(spark: SparkSession, *rows: Record) -> DataFrame:
    """Create a DataFrame from `pull_request` rows."""
    return make_df(spark, rows, schemas.PULL_REQUESTS)


def team(name: str | None, *repositories: str) -> Record:
    """Build a team table row, which is also a valid team page node."""
    return {
        "name": name,
        "repositories": {"nodes": [{"nameWithOwner": r} for r in repositories]},
    }


def as_node(row: Record) -> Record:
    """Convert a fact table row to the search result node it would be ingested from."""
    author = row["author"]
    labels = row["labelNames"]
    committed = row["firstCommittedAt"]
    return {
        **{k: v for k, v in row.items() if k not in ("labelNames", "firstCommittedAt")},
        "author": author
        and {"__typename": author["typename"], "login": author["login"]},
        "commits": {
            "nodes": [{"commit": {"authoredDate": committed}}] if committed else []
        },
        "labels": (
            None if labels is None else {"nodes": [n and {"name": n} for n in labels]}
        ),
    }


def node(name: str, merged: Moment, **fields: Any) -> Record:
    """Build a search result node."""
    return as_node(pull_request(name, merged, **fields))


def as_json(value: Any, **options: Any) -> str:
    """Serialize a value to JSON with ISO-8601 timestamps."""
    return json.dumps(value, default=datetime.isoformat, **options)


def search_body(nodes: Iterable[Record | None], next_cursor: str | None = None) -> str:
    """Build the JSON response body for a search request."""
    page_info = {"endCursor": next_cursor, "hasNextPage": next_cursor is not None}
    return as_json({"search": {"nodes": list(nodes), "pageInfo": page_info}})


def search_page(page_id: int, body: str | list | None, **fields: Any) -> Record:
    """Build a raw search page record from a response body or a list of nodes."""
    fetched_at = to_instant("2024-06-01")
    return {
        "page_id": page_id,
        "run_id": 1,
        "search_id": page_id,
        "merged_from": fetched_at,
        "merged_to": fetched_at,
        "after_cursor": None,
        "fetched_at": fetched_at,
        "body": search_body(body) if isinstance(body, list) else body,
        **fields,
    }


def search_pages(spark: SparkSession, *bodies: str | list | None) -> DataFrame:
    """Create a DataFrame of raw search pages with a new run ID and page IDs starting at 1."""
    run_id = next(_RUN_IDS)
    pages = [
        search_page(page_id, body, run_id=run_id)
        for page_id, body in enumerate(bodies, 1)
    ]
    return make_df(spark, pages, schemas.SEARCH_PAGES)


def team_body(nodes: Iterable[Record | None]) -> str:
    """Build the JSON response body for a teams request."""
    return as_json({"organization": {"teams": {"nodes": list(nodes)}}})


def team_pages(
    spark: SparkSession, *pages: tuple[Moment, str | list | None]
) -> DataFrame:
    """Create a DataFrame of raw team pages from (listing timestamp, body or nodes) pairs."""
    rows = [
        (
            page_id,
            to_instant(listed_at),
            team_body(body) if isinstance(body, list) else body,
        )
        for page_id, (listed_at, body) in enumerate(pages, 1)
    ]
    return make_df(spark, rows, schemas.TEAM_PAGES)


def load_lines(spark: SparkSession, *files: Iterable[str | Record]) -> DataFrame:
    """Create a DataFrame of load file lines from text or records; files and lines are 1-indexed."""
    rows = [
        (file_id, line_no, line if isinstance(line, str) else as_json(line))
        for file_id, lines in enumerate(files, 1)
        for line_no, line in enumerate(lines, 1)
    ]
    return make_df(spark, rows, schemas.LOAD_LINES)
