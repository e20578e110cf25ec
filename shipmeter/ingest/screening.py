"""Validate search pages and their nodes to determine which records can be loaded."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions.instants import parse_instant
from shipmeter.operators.versions import latest_per_key
from shipmeter.schemas import PULL_REQUEST_COLUMNS
from shipmeter.sources.pages import (
    OK,
    is_valid,
    node_fields,
    normalize_pull_requests,
    parse_search_pages,
)

# A pull request can be fetched many times. Its last version in this order is the current one.
FETCH_ORDER = ("fetched_at", "page_id", "position")

# The columns that identify a request across retries.
REQUEST_KEY = ("run_id", "search_id", "after_cursor")


def _node_status(node: Column) -> Column:
    return (
        F.when(node.isNull(), "null_node")
        .when(node["id"].isNull(), "no_id")
        .when(parse_instant(node["mergedAt"]).isNull(), "no_merge_time")
        .otherwise(OK)
    )


def validate_pages(pages: DataFrame) -> DataFrame:
    """Return one row per page with its status, plus node counts if valid or its `body` if not."""
    unusable_nodes = F.filter("nodes", lambda node: _node_status(node) != OK)
    return parse_search_pages(pages, node_fields("id", "mergedAt")).select(
        "page_id",
        "status",
        F.array_size("nodes").cast("long").alias("node_count"),
        F.array_size(unusable_nodes).cast("long").alias("unusable_nodes"),
        F.col("pageInfo.hasNextPage").alias("has_next_page"),
        F.when(~is_valid(), F.col("body")).alias("body"),
    )


def screen_pages(pages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse search pages once and explode them into validated entries for an import.

    Each node produces one entry with the pull request columns. A page with no nodes produces one
    entry with a null `position`. `status` reports the page's error, or otherwise the node's. For
    invalid entries, `body` holds the text of the page or node.
    """
    return screen_parsed_pages(parse_search_pages(pages), *passthrough_cols)


def screen_parsed_pages(parsed: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Build the same entries as `screen_pages` from the output of `parse_search_pages`."""
    node = F.col("node")
    entries = parsed.select(
        *passthrough_cols,
        "page_id",
        "fetched_at",
        "status",
        F.when(~is_valid(), F.col("body")).alias("body"),
        F.posexplode_outer("nodes").alias("position", "node"),
    )
    status = F.when(is_node(), _node_status(node)).otherwise(F.col("status"))
    validated = entries.withColumn("status", status).withColumn(
        "body", F.when(~is_valid(), F.coalesce("body", F.to_json(node)))
    )
    return normalize_pull_requests(validated)


def is_node() -> Column:
    """Return whether a validated entry represents a node rather than a page."""
    return F.col("position").isNotNull()


def is_usable() -> Column:
    """Return whether a validated entry is a pull request that can be loaded."""
    return is_node() & is_valid()


def is_first_entry_of_valid_page() -> Column:
    """Return a predicate that is true for exactly one entry of each valid page."""
    return F.coalesce(F.col("position") == 0, is_valid())


def requests(entries: DataFrame) -> DataFrame:
    """Return one row per request in `entries`, with `answered` true if it received a valid page."""
    return entries.groupBy(*REQUEST_KEY).agg(
        F.bool_or(is_first_entry_of_valid_page()).alias("answered")
    )


def get_latest_versions(entries: DataFrame, *group_cols: str) -> DataFrame:
    """Return the latest version of each pull request, overall or per `group_cols` group."""
    order_cols = [name for name in FETCH_ORDER if name not in group_cols]
    versions = entries.select(*PULL_REQUEST_COLUMNS, *order_cols, *group_cols)
    return latest_per_key(versions, ["id", *group_cols], order_cols)
