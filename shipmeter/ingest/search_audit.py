"""Verify that each paginated search was fully archived, and find gaps in coverage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shipmeter.functions.instants import date_array, utc_date, utc_midnight
from shipmeter.operators.graphs import find_reachable_nodes
from shipmeter.operators.versions import latest_per_key
from shipmeter.session import checkpoint
from shipmeter.sources.pages import is_valid, node_fields, parse_search_pages


def search_chain_audit(pages: DataFrame) -> DataFrame:
    """Return one audit row per search by following cursors through each request's last valid page.

    A search is `complete` if the chain reaches a final page, `broken` if it leads to a missing or
    invalid page, and a `loop` otherwise. Unreachable valid pages are counted in `pages_stranded`.
    """
    attempts = parse_search_pages(pages, node_fields("number")).select(
        _request_key(F.col("search_id"), F.col("after_cursor")).alias("node"),
        is_valid().alias("valid"),
        "page_id",
        F.array_size("nodes").alias("size"),
        F.when(
            F.col("pageInfo.hasNextPage"),
            _request_key(F.col("search_id"), F.col("pageInfo.endCursor")),
        ).alias("next"),
    )
    requests = checkpoint(latest_per_key(attempts, ["node"], ["valid", "page_id"]))
    start_nodes = requests.select(
        _request_key(F.col("node.search_id"), F.lit(None)).alias("node")
    )
    reachable = find_reachable_nodes(
        start_nodes, requests.filter(F.col("next").isNotNull())
    )

    is_reachable = F.col("needed")
    has_valid_page = F.col("valid")
    is_visited = is_reachable & has_valid_page
    status = (
        F.when(F.bool_or(is_reachable & ~has_valid_page), "broken")
        .when(F.bool_or(is_visited & F.col("next").isNull()), "complete")
        .otherwise("loop")
    )
    return (
        requests.join(reachable.withColumn("needed", F.lit(True)), "node", "full")
        .fillna(False, ["needed", "valid"])
        .groupBy(F.col("node.search_id").alias("search_id"))
        .agg(
            status.alias("status"),
            F.count_if(is_visited).alias("pages_reached"),
            F.sum(F.when(is_visited, F.col("size")).otherwise(0)).alias("node_count"),
            F.count_if(has_valid_page & ~is_reachable).alias("pages_stranded"),
        )
    )


def _request_key(search_id: Column, cursor: Column) -> Column:
    return F.struct(search_id.alias("search_id"), cursor.cast("string").alias("cursor"))


def uncovered_merge_ranges(pages: DataFrame) -> DataFrame:
    """Return the merge time ranges to refetch: those requested but not covered by a complete search.

    Contiguous ranges are merged within each UTC `date`.
    """
    searches = (
        pages.groupBy("search_id")
        .agg(
            F.min("merged_from").alias("merged_from"),
            F.max("merged_to").alias("merged_to"),
        )
        .join(search_chain_audit(pages), "search_id")
        .withColumn(
            "date",
            F.explode(date_array(utc_date("merged_from"), utc_date("merged_to"))),
        )
    )
    start = F.greatest("merged_from", utc_midnight("date"))
    end = F.least("merged_to", utc_midnight(F.date_add("date", 1)))
    boundaries = F.explode(F.create_map(start, F.lit(1), end, F.lit(-1))).alias(
        "at", "step"
    )
    coverage_delta = F.when(F.col("status") == "complete", F.col("step")).otherwise(0)
    deltas = (
        searches.filter(start < end)
        .select("date", "status", boundaries)
        .groupBy("date", "at")
        .agg(F.sum("step").alias("asked"), F.sum(coverage_delta).alias("covered"))
    )

    window = Window.partitionBy("date").orderBy("at")
    is_missing = (F.sum("asked").over(window) > 0) & (
        F.sum("covered").over(window) == 0
    )
    return (
        deltas.withColumn("missing", is_missing)
        .withColumn(
            "turns", F.col("missing") != F.lag("missing", default=False).over(window)
        )
        .filter("turns")
        .withColumn("merged_to", F.lead("at").over(window))
        .filter("missing")
        .select("date", F.col("at").alias("merged_from"), "merged_to")
    )
