"""Saved responses from the code host's API: pull-request searches and team listings.

Failed requests also save a body, and a permissive parser cannot distinguish an error from an empty
result. Because a reload deletes rows missing from its input, each page is first given a `status`:

- `ok`: JSON with a possibly empty array of nodes at the expected path
- `no_body`: the body is null or empty
- `malformed`: invalid JSON, such as a truncated response
- `api_error`: JSON that contains errors instead of nodes
- `wrong_shape`: any other JSON
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from shipmeter.functions.instants import parse_instant
from shipmeter.functions.json_values import STRICT_SYNTAX, is_well_formed, sentinel_for
from shipmeter.operators.nested import with_column_evaluated_once
from shipmeter.schemas import (
    PAGE_INFO,
    PULL_REQUEST_NODE,
    REPOSITORY,
    TEAM,
    TEAMS,
    TEXT,
    record,
)

OK = "ok"

# One or more folders read as a single dataset.
Folders = str | list[str]

# Maximum number of elements requested for each nested list in a node.
LIST_LIMITS = {"commits": 1, "labels": 100, "repositories": 100}

# Page files hold one page per line. A corrupt line fails the read; a corrupt body is kept as data.
_FILE_OPTIONS = {
    "mode": "FAILFAST",
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
}


def read_page_files(
    spark: SparkSession, folder: Folders, schema: StructType
) -> DataFrame:
    """Read pages from the JSON files under `folder`; `schema` is `SEARCH_PAGES` or `TEAM_PAGES`."""
    return (
        spark.read.schema(schema)
        .options(**_FILE_OPTIONS)
        .json(folder, recursiveFileLookup=True)
    )


def read_bare_responses(spark: SparkSession, folder: Folders) -> DataFrame:
    """Read pages from files that contain one raw response per line.

    The file modification time is used as `fetched_at`, and the folder is treated as one team
    listing. Without request metadata, each distinct response is a search with an unknown range.
    """
    pages = spark.read.text(folder, recursiveFileLookup=True).select(
        F.monotonically_increasing_id().alias("page_id"),
        F.xxhash64("value").alias("search_id"),
        F.lit(None).cast("string").alias("after_cursor"),
        *(
            F.lit(None).cast("timestamp").alias(name)
            for name in ("merged_from", "merged_to")
        ),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("body"),
    )
    max_fetched_at = pages.agg(F.max("fetched_at")).scalar()
    return pages.filter(F.col("body") != "").withColumn("refreshed_at", max_fetched_at)


def stream_page_files(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int
) -> DataFrame:
    """Stream new page files like `read_page_files`, up to `batch_bytes` per micro-batch."""
    reader = spark.readStream.schema(schema).options(**_FILE_OPTIONS)
    return reader.option("maxBytesPerTrigger", batch_bytes).json(folder)


def write_page_files(pages: DataFrame, folder: str, *partition_cols: str) -> None:
    """Append pages to a folder of JSON files, partitioned by `partition_cols`."""
    pages.write.mode("append").partitionBy(*partition_cols).options(
        **_FILE_OPTIONS
    ).json(folder)


def parse_search_pages(
    pages: DataFrame, node_type: DataType = PULL_REQUEST_NODE
) -> DataFrame:
    """Add `status`, `nodes` and `pageInfo`. Nodes may use a partial schema or stay JSON strings."""
    return _parse(pages, ["search"], node_type)


def parse_team_pages(pages: DataFrame, node_type: DataType = TEAMS) -> DataFrame:
    """Add `status`, `nodes` and `pageInfo` to team listing pages, like `parse_search_pages`."""
    return _parse(pages, ["organization", "teams"], node_type)


def node_fields(*names: str) -> StructType:
    """Return a subset of the search result schema, so jobs can skip parsing unused fields."""
    return StructType([PULL_REQUEST_NODE[name] for name in names])


def is_valid() -> Column:
    """Return a predicate that matches parsed pages with status `ok`."""
    return F.col("status") == OK


def _parse(pages: DataFrame, path: Sequence[str], node_type: DataType) -> DataFrame:
    """Parse each body once, with a trailing sentinel as described in `json_values`.

    Only bodies that fail to parse cleanly are reparsed, to separate syntax from schema errors.
    """
    result_schema = record(nodes=ArrayType(node_type), pageInfo=PAGE_INFO)
    nested = reduce(
        lambda inner, name: record(**{name: inner}), reversed(path), result_schema
    )
    response_schema = nested.add("errors", TEXT).add("seal", TEXT)
    body = F.col("body")
    wrapped = F.concat(
        F.lit('{"parts":['),
        body,
        F.lit(',{"seal":"'),
        sentinel_for(body),
        F.lit('"}]}'),
    )
    parsed = F.from_json(
        wrapped,
        record(parts=ArrayType(response_schema), damage=TEXT),
        {**STRICT_SYNTAX, "columnNameOfCorruptRecord": "damage"},
    )

    response = F.get("_parsed.parts", 0)
    result = reduce(Column.getField, path, response)
    parsed_ok = F.col("_parsed.damage").isNull() & (
        F.get("_parsed.parts", 1)["seal"] == sentinel_for(body)
    )
    status = (
        F.when(body.isNull() | (body == ""), "no_body")
        .when(~F.when(parsed_ok, True).otherwise(is_well_formed(body)), "malformed")
        .when(result["nodes"].isNotNull(), OK)
        .when(response["errors"].isNotNull(), "api_error")
        .otherwise("wrong_shape")
    )
    return (
        with_column_evaluated_once(pages, "_parsed", parsed)
        .withColumn("status", status)
        .withColumns(
            {name: F.when(is_valid(), result[name]) for name in result_schema.names}
        )
        .drop("_parsed")
    )


def explode_nodes(parsed: DataFrame, *keep_cols: str) -> DataFrame:
    """Explode valid pages to one row per `node`, with its zero-based `position` and `keep_cols`."""
    return parsed.select(*keep_cols, F.posexplode("nodes").alias("position", "node"))


def normalize_pull_requests(nodes: DataFrame) -> DataFrame:
    """Flatten the search result `node` into the columns of the pull-request table.

    Missing fields become null. Lead time starts at the first listed commit, even if a later one
    has an earlier timestamp.
    """
    node = F.col("node")
    author = node["author"]
    account = F.struct(
        author["login"].alias("login"), author["__typename"].alias("typename")
    )
    first_commit = F.get(node["commits"]["nodes"], 0)["commit"]
    return nodes.select(
        "*",
        "node.id",
        "node.title",
        F.when(author.isNotNull(), account).alias("author"),
        "node.url",
        parse_instant(node["createdAt"]).alias("createdAt"),
        parse_instant(node["mergedAt"]).alias("mergedAt"),
        "node.additions",
        "node.deletions",
        parse_instant(first_commit["authoredDate"]).alias("firstCommittedAt"),
        "node.number",
        "node.repository",
        "node.baseRefName",
        "node.headRefName",
        "node.reviews",
        node["labels"]["nodes"]["name"].alias("labelNames"),
    ).drop("node")


def normalize_teams(nodes: DataFrame) -> DataFrame:
    """Expand each non-null team `node` into the team table's columns, preserving nested fields."""
    return nodes.filter(F.col("node").isNotNull()).select("*", "node.*").drop("node")


def pull_request_rows(parsed: DataFrame) -> DataFrame:
    """Return one typed row per node of the valid search pages, with `page_id` for lineage."""
    return normalize_pull_requests(explode_nodes(parsed, "page_id"))


def team_repository_rows(parsed: DataFrame) -> DataFrame:
    """Return one row per repository entry in valid team pages, with its position in the page."""
    entries = F.posexplode("node.repositories.nodes.nameWithOwner")
    return explode_nodes(parsed, "page_id", "refreshed_at").select(
        "page_id",
        "refreshed_at",
        F.col("position").alias("team_position"),
        F.col("node.name").alias(TEAM),
        entries.alias("repository_position", REPOSITORY),
    )
