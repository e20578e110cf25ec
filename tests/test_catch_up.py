"""Tests for reloading failed or late-arriving days, only when the archive fully covers them."""

from __future__ import annotations

from datetime import date

import pytest

from shipmeter import nightly
from shipmeter.cli import main
from shipmeter.ingest.catch_up import catch_up
from shipmeter.periods import Period, to_instant
from shipmeter.schemas import SEARCH_PAGES
from shipmeter.sources.archives import PageFiles
from shipmeter.sources.fact_table import FactTable
from tests import builders
from tests.builders import (
    API_ERROR,
    Stopped,
    ids_of,
    node,
    pull_request,
    collect_rows,
    search_body,
)
from tests.files import unreadable


def page(
    page_id, day, body, after=None, hours=("00:00", "23:59:59.999999"), search_id=None
):
    """Build a search page for the given time range on a day in June 2024."""
    start, end = (to_instant(f"2024-06-{day:02}T{hour}") for hour in hours)
    request = {"search_id": search_id or day, "after_cursor": after}
    return builders.search_page(
        page_id, body, merged_from=start, merged_to=end, **request
    )


def outcomes(reports):
    return [report.outcome for report in reports]


@pytest.fixture
def table(spark, database):
    fact_table = FactTable(spark, f"{database}.pull_requests", "month")
    initial_rows = (pull_request(f"old {day}", f"2024-06-0{day}") for day in (1, 2, 3))
    fact_table.replace(builders.facts(spark, *initial_rows))
    return fact_table


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "pages").mkdir()
    return tmp_path / "pages"


def save(directory, *pages):
    path = directory / f"{pages[0]['page_id']}.json"
    path.write_text("\n".join(map(builders.as_json, pages)))
    return path


@pytest.mark.usefixtures("no_broadcasts")
def test_reloads_only_days_covered_by_complete_searches(spark, table):
    pages = [
        page(1, 1, [node("morning", "2024-06-01T08:00")], hours=("00:00", "12:00")),
        page(
            2,
            1,
            [node("stray", "2024-06-03T08:00")],
            hours=("12:00", "18:00"),
            search_id=11,
        ),
        page(3, 1, [], hours=("15:00", "23:59:59.999999"), search_id=21),
        page(4, 2, []),
        page(5, 3, [], hours=("00:00", "11:59:59.999999")),
        page(6, 4, API_ERROR),
        page(7, 5, search_body([], "lost")),
        page(8, 5, [], after="last"),
        page(9, 6, [], after="no first page"),
        page(10, 7, search_body([], "loop")),
        page(11, 7, search_body([], "loop"), after="loop"),
    ]
    pages_df = builders.make_df(spark, pages, SEARCH_PAGES)
    reports = catch_up(pages_df, table, Period.of("2024-06-01T09:00", "2024-06-08"))
    assert outcomes(reports) == ["reloaded"] * 2 + ["incomplete"] * 6
    assert [report.covered_share for report in reports] == [1, 1, 0.5, 0, 0, 0, 0, 0]
    assert ids_of(table.read()) == ["morning", "old 3"]


def test_late_pages_reload_only_affected_days_after_failed_commit(
    spark, table, inbox, monkeypatch
):
    def run_catch_up():
        period = Period.of("2024-06-01", "2024-06-03")
        return outcomes(catch_up(PageFiles(spark, str(inbox)), table, period))

    def fail_commit(*_):
        raise Stopped

    unchanged_day_file = save(inbox, page(1, 2, [node("b", "2024-06-02")]))
    save(inbox, page(2, 1, [node("a", "2024-06-01")]), page(3, 3, API_ERROR))
    assert run_catch_up() == ["reloaded", "reloaded", "incomplete"]
    old_version = table.version()

    edited_node = node("a", "2024-06-01", title="Edited")
    save(inbox, page(4, 1, [edited_node]), page(5, 3, [node("c", "2024-06-03")]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(FactTable, "commit", fail_commit)
        run_catch_up()
    with unreadable([unchanged_day_file]):
        assert run_catch_up() == ["reloaded", "current", "reloaded"]
    assert dict(collect_rows(table.read(), "id", "title")) == dict(
        a="Edited", b="Change", c="Change"
    )
    assert table.days_changed_since(old_version.bookmark) == {
        date(2024, 6, 1),
        date(2024, 6, 3),
    }
    with unreadable(inbox.iterdir()):
        assert run_catch_up() == ["current"] * 3
    assert table.version().number == old_version.number + 1


def test_nightly_lookback_backfills_missed_run(spark, table, inbox, monkeypatch):
    mart_inputs = []
    monkeypatch.setattr(
        nightly, "update_marts", lambda *_: mart_inputs.append(table.read())
    )
    save(
        inbox,
        *(page(day, day, [node(f"new {day}", f"2024-06-0{day}")]) for day in (1, 2, 3)),
    )
    archive = PageFiles(spark, str(inbox))
    databases = [table.database] * 2
    report = nightly.run_nightly_refresh(
        archive, *databases, today=date(2024, 6, 4), look_back=1
    )
    assert report.import_ok and outcomes(report.earlier_days) == ["reloaded"]
    assert list(map(ids_of, mart_inputs)) == [["new 2", "new 3", "old 1"]]


def test_cli_creates_missing_table_from_deliveries(spark, database, inbox, capsys):
    (inbox / "run 1").mkdir()
    nodes = [node("ours", "2024-06-01"), node("theirs", "2024-06-01", repo="other/api")]
    save(inbox / "run 1", page(1, 1, nodes))
    (inbox / "run 1" / "_SUCCESS").touch()
    options = ["--deliveries", "--organisation", "acme", "--database", database]
    assert main(["catch-up", str(inbox), "2024-06-01", "2024-06-02", *options]) == 0
    assert (
        capsys.readouterr().out
        == "2024-06-01\treloaded\t100.0%\n2024-06-02\tincomplete\t0.0%\n"
    )
    assert ids_of(spark.table(f"{database}.pull_requests")) == ["ours"]
