"""Truncate nested lists to their per-request limits and report the dropped elements.

Imports keep every element they receive; these jobs exist for comparison with truncated data. They
store each node as JSON, including fields not in the schema, and return one row per list that
exceeded its limit, with the `kept` and `dropped` elements.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter.operators.nested import truncate_nested_array, with_column_evaluated_once
from shipmeter.schemas import TEAMS, TEXT
from shipmeter.session import checkpoint
from shipmeter.sources.pages import (
    LIST_LIMITS,
    explode_nodes,
    node_fields,
    parse_search_pages,
    parse_team_pages,
)
from shipmeter.sources.tables import Table


def cap_search_nodes(pages: DataFrame, table: Table) -> DataFrame:
    """Write all search results to `table` with their commit and label lists truncated."""
    display_fields = {"commits": "commit.authoredDate", "labels": "name"}
    return _truncate_lists(
        parse_search_pages(pages, TEXT),
        node_fields(*display_fields),
        display_fields,
        table,
    )


def cap_team_nodes(pages: DataFrame, table: Table) -> DataFrame:
    """Write all listed teams to `table` with their repository lists truncated."""
    return _truncate_lists(
        parse_team_pages(pages, TEXT), TEAMS, {"repositories": "nameWithOwner"}, table
    )


def _truncate_lists(
    parsed_pages: DataFrame,
    schema: StructType,
    display_fields: Mapping[str, str],
    table: Table,
) -> DataFrame:
    """Write the nodes to `table` with their lists truncated and return the truncation report.

    `display_fields` maps each list to truncate to the field representing an element in the report.
    """
    nodes = truncated_nodes = checkpoint(explode_nodes(parsed_pages, "page_id"))
    for name in display_fields:
        truncated_nodes = truncate_nested_array(
            truncated_nodes, f"node.{name}.nodes", LIST_LIMITS[name]
        )
    table.replace(truncated_nodes)
    parsed_nodes = with_column_evaluated_once(
        nodes, "lists", F.from_json("node", schema)
    )
    truncations = F.array(
        *(_cut(name, field_path) for name, field_path in display_fields.items())
    )
    report = parsed_nodes.select(
        "page_id", "position", F.inline(F.array_compact(truncations))
    )
    return report.select("list_name", "page_id", "position", "kept", "dropped")


def _cut(list_name: str, field_path: str) -> Column:
    """Split a node's list into `kept` and `dropped` values; null if it is within its limit."""
    limit = LIST_LIMITS[list_name]
    items = F.col(f"lists.{list_name}.nodes")
    values = reduce(Column.getField, field_path.split("."), items)
    truncation = F.struct(
        F.lit(list_name).alias("list_name"),
        F.slice(values, 1, limit).alias("kept"),
        F.slice(values, limit + 1, F.array_size(items)).alias("dropped"),
    )
    return F.when(F.array_size(items) > limit, truncation)
