"""Schemas for the warehouse tables and the code host's archived API responses."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEAM = "teamName"
REPOSITORY = "repositoryNameWithOwner"

TEXT = StringType()
INTEGER = LongType()
INSTANT = TimestampType()


def record(**fields: DataType) -> StructType:
    """Build a struct of nullable fields in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def _node_list(**fields: DataType) -> StructType:
    return record(nodes=ArrayType(record(**fields)))


PULL_REQUESTS = record(
    id=TEXT,
    title=TEXT,
    author=record(login=TEXT, typename=TEXT),
    url=TEXT,
    createdAt=INSTANT,
    mergedAt=INSTANT,
    additions=INTEGER,
    deletions=INTEGER,
    firstCommittedAt=INSTANT,
    number=INTEGER,
    repository=record(nameWithOwner=TEXT),
    baseRefName=TEXT,
    headRefName=TEXT,
    reviews=record(totalCount=INTEGER),
    labelNames=ArrayType(TEXT),
)
PULL_REQUEST_COLUMNS = tuple(PULL_REQUESTS.names)

TEAMS = record(name=TEXT, repositories=_node_list(nameWithOwner=TEXT))

TEAMS_TO_SHOW = record(teamName=TEXT)

IMPORT_RUNS = record(
    run_id=INTEGER,
    started_at=INSTANT,
    start_date=TEXT,
    end_date=TEXT,
    use_reindex_table=TEXT,
)

INCIDENTS = record(
    incident_id=INTEGER, repository=TEXT, opened_at=INSTANT, resolved_at=INSTANT
)

LOAD_LINES = record(file_id=INTEGER, line_no=INTEGER, line=TEXT)

# Each archived page stores the raw response in `body`, along with its request metadata.
SEARCH_PAGES = record(
    page_id=INTEGER,
    run_id=INTEGER,
    search_id=INTEGER,
    merged_from=INSTANT,
    merged_to=INSTANT,
    after_cursor=TEXT,
    fetched_at=INSTANT,
    body=TEXT,
)

TEAM_PAGES = record(page_id=INTEGER, refreshed_at=INSTANT, body=TEXT)

PAGE_INFO = record(endCursor=TEXT, hasNextPage=BooleanType())

# A single search result in a response body. Timestamps are unparsed ISO-8601 strings.
PULL_REQUEST_NODE = record(
    id=TEXT,
    title=TEXT,
    author=record(__typename=TEXT, login=TEXT),
    url=TEXT,
    number=INTEGER,
    repository=record(nameWithOwner=TEXT),
    createdAt=TEXT,
    mergedAt=TEXT,
    additions=INTEGER,
    deletions=INTEGER,
    commits=_node_list(commit=record(authoredDate=TEXT)),
    baseRefName=TEXT,
    headRefName=TEXT,
    reviews=record(totalCount=INTEGER),
    labels=_node_list(name=TEXT),
)
