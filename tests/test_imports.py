"""The importers of pull requests and teams, and the replay of logged runs."""

from __future__ import annotations

from datetime import date

import pytest

from shipmeter.errors import LoadError
from shipmeter.ingest import promotion
from shipmeter.ingest import pull_requests as importer
from shipmeter.ingest.quarantine import Quarantine
from shipmeter.ingest.runs import REPLAYED_RUN, replay_import_runs
from shipmeter.ingest.teams import import_teams
from shipmeter.periods import to_instant
from shipmeter.schemas import IMPORT_RUNS, SEARCH_PAGES
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import Table
from tests import builders
from tests.builders import (
    API_ERROR,
    Stopped,
    ids_of,
    node,
    pull_request,
    collect_rows,
    search_pages,
    team,
)

TODAY = date(2024, 1, 11)


@pytest.fixture
def table(spark, database):
    fact_table = FactTable(spark, f"{database}.pull_requests")
    initial_rows = pull_request("old", "2023-12-01"), pull_request(
        "stale", "2024-01-10T05:00"
    )
    fact_table.replace(builders.facts(spark, *initial_rows))
    return fact_table


def test_daily_import_reloads_yesterday_and_quarantines_invalid_records(spark, table):
    pages_df = search_pages(
        spark,
        [
            node("border", "2024-01-11", title="First"),
            None,
            node("early", "2024-01-09T23:59"),
        ],
        API_ERROR,
        [node("border", "2024-01-11", title="Edited"), {"id": "open"}, {}],
        [node("foreign", "2024-01-10T12:00", repo="acme-labs/api")],
        [],
    )
    for _ in range(2):
        report = importer.import_pull_requests(
            pages_df, table, organisation="acme", today=TODAY
        )
        assert collect_rows(table.read(), "id", "title") == [
            ("border", "Edited"),
            ("old", "Change"),
        ]
        assert collect_rows(
            Quarantine(table).read(), "page_id", "position", "status", "body"
        ) == [
            (1, 1, "null_node", None),
            (2, None, "api_error", API_ERROR),
            (3, 1, "no_merge_time", '{"id":"open"}'),
            (3, 2, "no_id", "{}"),
        ]
    assert (report.valid_pages, report.invalid_pages) == (4, 1)
    assert (report.unusable_nodes, report.nodes_in_period) == (3, 2)


def test_api_errors_are_not_treated_as_empty_results(spark, table):
    with pytest.raises(LoadError):
        importer.import_pull_requests(
            search_pages(spark, API_ERROR, None), table, today=TODAY
        )
    assert ids_of(table.read()) == ["old", "stale"]
    importer.import_pull_requests(search_pages(spark, []), table, today=TODAY)
    assert ids_of(table.read()) == ["old"]


def test_import_fails_when_failed_searches_leave_coverage_gap(spark, table):
    def make_page(page_id, body, start_hour, end_hour, **fields):
        start, end = (
            to_instant(f"2024-01-10T{hour}:00") for hour in (start_hour, end_hour)
        )
        return builders.search_page(
            page_id, body, merged_from=start, merged_to=end, **fields
        )

    def run_import(*extra_pages, **options):
        pages = [
            builders.search_page(1, API_ERROR),
            make_page(2, [node("a", "2024-01-10")], "00", "12"),
            make_page(3, [], "10", "14"),
            make_page(4, API_ERROR, "10", "14", search_id=3, after_cursor="next"),
        ]
        pages_df = builders.make_df(spark, [*pages, *extra_pages], SEARCH_PAGES)
        return importer.import_pull_requests(pages_df, table, today=TODAY, **options)

    with pytest.raises(importer.ImportFailed, match="1 requests"):
        run_import(make_page(5, [], "13", "20"))
    assert ids_of(table.read()) == ["old", "stale"]
    assert run_import(make_page(6, [], "12", "20")).failed_requests == 1
    assert (
        run_import(
            make_page(7, [], "10", "14", search_id=3, after_cursor="next")
        ).failed_requests
        == 0
    )
    assert run_import(strict=False).failed_requests == 1
    assert ids_of(table.read()) == ["a", "old"]


def test_incremental_import_does_not_reparse_or_requarantine_old_pages(spark, table):
    def run_import(today, *bodies):
        pages = [
            builders.search_page(page_id, body)
            for page_id, body in enumerate(bodies, 1)
        ]
        pages_df = builders.make_df(spark, pages, SEARCH_PAGES)
        return importer.import_pull_requests(pages_df, table, today=today)

    out_of_range_nodes = [node("early bird", "2024-01-11T08:00")]
    run_import(
        TODAY, [node("a", "2024-01-10T08:00"), None], API_ERROR, out_of_range_nodes
    )
    # Saved pages are immutable. The first two are modified only to verify they are not reparsed.
    sentinel_nodes = [node("parsed again", "2024-01-11T09:00")]
    new_nodes = [node("b", "2024-01-11T10:00"), {}]
    report = run_import(
        date(2024, 1, 12), sentinel_nodes, sentinel_nodes, out_of_range_nodes, new_nodes
    )
    assert ids_of(table.read()) == ["a", "b", "early bird", "old"]
    assert collect_rows(Quarantine(table).read(), "page_id", "position") == [
        (1, 1),
        (2, None),
        (4, 1),
    ]
    assert (report.valid_pages, report.invalid_pages, report.unusable_nodes) == (
        3,
        1,
        2,
    )


def test_first_import_creates_default_table(spark, database):
    spark.catalog.setCurrentDatabase(database)
    try:
        importer.import_pull_requests(
            search_pages(spark, [node("a", "2024-01-10")]), today=TODAY
        )
    finally:
        spark.catalog.setCurrentDatabase("default")
    assert ids_of(spark.table(f"{database}.pull_requests")) == ["a"]


@pytest.mark.parametrize(
    ("resume_key", "slices_again"), [(None, [22, 15, 8]), ("january", [15, 8])]
)
def test_interrupted_backfill_restarts_or_resumes(
    spark, table, monkeypatch, resume_key, slices_again
):
    nodes = [
        node("a", "2024-01-01"),
        node("border", "2024-01-15"),
        node("moved", "2024-01-20"),
    ]
    pages_df = search_pages(spark, nodes, [node("moved", "2024-01-03")])
    original_replace_range = FactTable.replace_range
    slice_ends = []

    def fail_on_second_slice(self, batch, period):
        slice_ends.append(period.end.day)
        if len(slice_ends) == 2:
            raise Stopped
        original_replace_range(self, batch, period)

    monkeypatch.setattr(FactTable, "replace_range", fail_on_second_slice)
    options = {"start": "2024-01-01", "end": "2024-01-22", "resume_key": resume_key}
    with pytest.raises(Stopped):
        importer.backfill_pull_requests(pages_df, table, **options)
    assert ids_of(table.read()) == ["border", "old", "stale"]
    importer.backfill_pull_requests(pages_df, table, **options)
    assert ids_of(table.read()) == ["a", "border", "moved", "old"]
    assert slice_ends == [22, 15, *slices_again]


def test_rebuild_updates_live_table_only_on_promotion(spark, table):
    with pytest.raises(LoadError, match="no rebuild"):
        promotion.promote_rebuild(table)
    table.staging().replace(
        builders.facts(spark, pull_request("leftover", "2020-01-01"))
    )
    pages_df = search_pages(spark, [node("rebuilt", "2024-01-10")])
    importer.import_pull_requests(pages_df, table, today=TODAY, reindex=True)
    assert promotion.inspect_rebuild(table) == promotion.RebuildReport(
        staged_rows=1, live_rows=2
    )
    assert ids_of(table.read()) == ["old", "stale"]
    for _ in range(2):
        promotion.promote_rebuild(table)
        assert ids_of(table.read()) == ["rebuilt"]


def test_only_complete_listing_overwrites_teams(spark, database):
    teams_table = Table(spark, f"{database}.teams")
    older_page = ("2024-01-01", [team("alpha", "acme/api"), team("beta")])
    newer_page = ("2024-02-01", [team("alpha"), None])
    failed_listing = [("2024-03-01", [team("gamma")]), ("2024-03-01", API_ERROR)]

    def run_import(*pages):
        return import_teams(builders.team_pages(spark, *pages), teams_table)

    run_import(older_page)
    assert run_import(*failed_listing).loaded is None
    assert collect_rows(teams_table.read(), "name") == [("alpha",), ("beta",)]
    report = run_import(newer_page, *failed_listing, older_page)
    assert collect_rows(teams_table.read()) == [("alpha", {"nodes": []})]
    assert collect_rows(report.failed_listings) == [(to_instant("2024-03-01"), 2, 1)]
    run_import(("2024-04-01", []))
    assert teams_table.read().isEmpty()


def test_replay_uses_last_write_wins_and_reports_skip_reasons(spark, table):
    run_configs = [
        ("2024-01-05", "2024-01-10T04:00:00Z", None),
        ("2024-01-08", "2024-01-09", "true"),
        (None, None, "1"),
        ("last week", None, None),
        (None, None, None),
        (None, None, None),
    ]
    runs = [
        (run_id, to_instant(TODAY), *config)
        for run_id, config in enumerate(run_configs, 1)
    ]
    bodies = {
        1: [node("first", "2024-01-06"), node("overwritten", "2024-01-08")],
        2: [node("second", "2024-01-09"), node("outside", "2024-01-07")],
        3: [],
        4: [],
        6: API_ERROR,
    }
    pages = [
        builders.search_page(run_id, body, run_id=run_id)
        for run_id, body in bodies.items()
    ]
    input_dfs = builders.make_df(spark, runs, IMPORT_RUNS), builders.make_df(
        spark, pages, SEARCH_PAGES
    )
    for _ in range(2):
        skipped_df = replay_import_runs(*input_dfs, table, "acme")
        run_by_pr_id = dict(collect_rows(table.read_stored(), "id", REPLAYED_RUN))
        assert run_by_pr_id == {"first": 1, "old": None, "second": 2, "stale": None}
    assert table.read().count() == 4
    assert collect_rows(skipped_df) == [
        (3, "staging_target"),
        (4, "unreadable_date"),
        (5, "no_pages"),
        (6, "failed_request"),
    ]
