"""Tests for parsing saved API responses. The invalid response bodies are synthetic."""

from __future__ import annotations

import json

import pytest
from py4j.protocol import Py4JJavaError

from shipmeter.ingest import limits
from shipmeter.ingest.screening import screen_pages, validate_pages
from shipmeter.plans.snapshot import Snapshot
from shipmeter.schemas import SEARCH_PAGES
from shipmeter.sources import pages
from shipmeter.sources.tables import Table
from tests.builders import (
    API_ERROR,
    as_json,
    as_node,
    facts,
    node,
    pull_request,
    collect_rows,
    search_pages,
)

STATUS_CASES = [
    ('{"search":{"nodes":[]}}', "ok"),
    (' {"errors":[1],"search":{"nodes":[null]}}\n', "ok"),
    ('{"seal":1,"damage":"x","search":{"nodes":[]}}', "ok"),
    (None, "no_body"),
    ("", "no_body"),
    ('{"search":{"nodes":[{"id":"a"}', "malformed"),
    ('{"search":{"nodes":[]},}', "malformed"),
    ('{"search":{"nodes":[{"id":"a","x":tru,"y":{}}]}}', "malformed"),
    ('{"search":{"nodes":[]},"x":NaN}', "malformed"),
    ('{"search":{"nodes":[]}},{"seal":"0"}', "malformed"),
    ('{"search":{"nodes":[]}}]}', "malformed"),
    (API_ERROR, "api_error"),
    ('{"search":{"nodes":5},"errors":[]}', "api_error"),
    ('{"search":{"nodes":""}}', "wrong_shape"),
    ('{"search":[{"nodes":[]}]}', "wrong_shape"),
    ('"text"', "wrong_shape"),
]


def test_validation_assigns_expected_status_to_each_body(spark):
    validated_df = validate_pages(
        search_pages(spark, *(body for body, _ in STATUS_CASES))
    )
    statuses = [status for _, status in collect_rows(validated_df, "page_id", "status")]
    assert statuses == [status for _, status in STATUS_CASES]


def test_nodes_are_parsed_into_pull_request_rows(spark):
    rows = [
        pull_request(
            "full", "2024-01-02T03:04:05.000006", "2024-01-01", labelNames=["a", None]
        ),
        pull_request(
            "sparse", "2024-01-02", author=None, reviews=None, labelNames=None
        ),
    ]
    parsed_df = pages.parse_search_pages(
        search_pages(spark, [as_node(row) for row in rows])
    )
    result = pages.pull_request_rows(parsed_df).drop("page_id", "position")
    assert collect_rows(result) == collect_rows(facts(spark, *rows))


def test_lead_time_starts_at_the_first_listed_commit(spark):
    commits = [
        {"commit": {"authoredDate": f"2024-01-0{day}T00:00:00Z"}} for day in (5, 1)
    ]
    pages_df = search_pages(
        spark, [{**node("a", "2024-01-09"), "commits": {"nodes": commits}}]
    )
    assert collect_rows(screen_pages(pages_df), "firstCommittedAt")[0][0].day == 5


def test_page_files_round_trip(spark, awkward, tmp_path):
    pages_df = Snapshot(spark, awkward).read("pr_search_pages")
    output_dir = str(tmp_path / "pages")
    pages.write_page_files(pages_df, output_dir)
    assert collect_rows(
        pages.read_page_files(spark, output_dir, SEARCH_PAGES)
    ) == collect_rows(pages_df)


def test_malformed_page_file_raises_error(spark, tmp_path):
    (tmp_path / "pages.json").write_text('{"page_id": 1, "body": "cut')
    with pytest.raises(Py4JJavaError, match="MALFORMED_RECORD"):
        pages.read_page_files(spark, str(tmp_path), SEARCH_PAGES).collect()


def test_list_limits_preserve_other_fields_and_report_only_truncated_lists(
    spark, database
):
    names = [str(i) for i in range(101)]

    def make_nodes(labels):
        over_limit_node = node(
            "over",
            "2024-01-01",
            labelNames=labels,
            author=None,
            undeclared={"a": [1.5]},
        )
        return [node("at", "2024-01-01", labelNames=names[:100]), {}, over_limit_node]

    table = Table(spark, f"{database}.capped")
    report = limits.cap_search_nodes(search_pages(spark, make_nodes(names)), table)
    assert collect_rows(report) == [("labels", 1, 2, names[:100], ["100"])]
    stored_nodes = [json.loads(text) for _, _, text in collect_rows(table.read())]
    assert stored_nodes == json.loads(as_json(make_nodes(names[:100])))


def test_duplicate_json_key_does_not_drop_node_or_page(spark, database):
    unchanged_node = '{"id":"b","x":1,"x":2}'
    two_commit_node = (
        '{"y":1,"y":2,"commits":{"nodes":[{"commit":{"authoredDate":"first"}},null]}}'
    )
    body = f'{{"search":{{"nodes":[{two_commit_node},{unchanged_node},null]}}}}'
    table = Table(spark, f"{database}.capped")
    report = limits.cap_search_nodes(search_pages(spark, body), table)
    assert collect_rows(report) == [("commits", 1, 0, ["first"], [None])]
    assert collect_rows(table.read(), "position", "node") == [
        (0, '{"commits":{"nodes":[{"commit":{"authoredDate":"first"}}]},"y":2}'),
        (1, unchanged_node),
        (2, None),
    ]
