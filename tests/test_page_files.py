"""Tests for incremental imports from a directory that receives new page files daily."""

from __future__ import annotations

import os
from datetime import date

import pytest

from shipmeter.cli import main
from shipmeter.ingest.pull_requests import ImportFailed, import_pull_requests
from shipmeter.ingest.quarantine import Quarantine
from shipmeter.ingest.register import PageRegister
from shipmeter.periods import to_instant
from shipmeter.sources.archives import PageDeliveries, PageFiles
from shipmeter.sources.fact_table import FactTable
from tests.builders import (
    API_ERROR,
    Stopped,
    as_json,
    ids_of,
    node,
    collect_rows,
    search_page,
)
from tests.files import unreadable


@pytest.fixture
def table(spark, database):
    return FactTable(spark, f"{database}.pull_requests")


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "saved pages"


def save(path, *pages, bare=False):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(
        "\n".join(page["body"] if bare else as_json(page) for page in pages)
    )
    return path


@pytest.mark.parametrize("bare", [False, True], ids=["with requests", "bare"])
def test_import_skips_processed_files_without_merges_in_date_range(
    spark, table, folder, bare
):
    def run_import(day):
        archive = PageFiles(spark, str(folder), bare)
        return import_pull_requests(archive, table, today=date(2024, 1, day))

    first_pages = search_page(1, [node("a", "2024-01-09T08:00"), None]), search_page(
        2, API_ERROR
    )
    first_file = save(folder / "1.json", *first_pages, bare=bare)
    early_page = search_page(
        3, [node("a", "2024-01-09T09:00"), node("early", "2024-01-11T08:00")]
    )
    early_file = save(folder / "2.json", early_page, bare=bare)
    run_import(10)
    save(
        folder / "later" / "3.json",
        search_page(4, [node("b", "2024-01-11T09:00")]),
        bare=bare,
    )
    with unreadable([first_file]):
        run_import(12)
    with unreadable([first_file, early_file]):
        report = run_import(14)

    assert ids_of(table.read()) == ["a", "b", "early"]
    assert (report.valid_pages, report.invalid_pages, report.unusable_nodes) == (
        3,
        1,
        1,
    )
    assert collect_rows(Quarantine(table).read(), "status") == [
        ("api_error",),
        ("null_node",),
    ]
    assert PageRegister(table).read_partitions(["unit"]).count() == 3


def test_failed_request_in_processed_file_fails_import_until_retry_succeeds(
    spark, table, folder
):
    def run_import():
        return import_pull_requests(
            PageFiles(spark, str(folder)), table, today=date(2024, 1, 11)
        )

    noon = to_instant("2024-01-10T12:00")
    request = {"search_id": 7, "merged_from": noon, "merged_to": noon}
    error_file = save(
        folder / "1.json", search_page(1, []), search_page(2, API_ERROR, **request)
    )
    with pytest.raises(ImportFailed):
        run_import()
    with unreadable([error_file]):
        with pytest.raises(ImportFailed, match="1 requests"):
            run_import()
        save(folder / "2.json", search_page(3, [node("a", noon)], **request))
        assert run_import().failed_requests == 0
    assert ids_of(table.read()) == ["a"]


def test_crash_between_quarantine_and_register_writes_creates_no_duplicates(
    spark, table, folder, monkeypatch
):
    def simulate_crash(*_, **__):
        raise Stopped

    save(folder / "1.json", search_page(1, []), search_page(2, API_ERROR))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(PageRegister, "append", simulate_crash)
        import_pull_requests(PageFiles(spark, str(folder)), table)
    save(folder / "2.json", search_page(3, "{"))
    import_pull_requests(PageFiles(spark, str(folder)), table)
    assert collect_rows(Quarantine(table).read(), "page_id") == [(2,), (3,)]


def write_delivery(delivery_dir, *pages, bare=False):
    path = save(delivery_dir / "inner" / "pages.json", *pages, bare=bare)
    (delivery_dir / "_SUCCESS").touch()
    return path


@pytest.mark.parametrize("bare", [False, True], ids=["with requests", "bare"])
def test_import_reads_only_completed_deliveries_that_are_new_or_in_range(
    spark, table, folder, bare
):
    def run_import(day):
        archive = PageDeliveries(spark, str(folder), bare)
        return import_pull_requests(archive, table, today=date(2024, 1, day))

    first_pages = search_page(1, [node("a", "2024-01-09T08:00")]), search_page(
        2, API_ERROR
    )
    first_file = write_delivery(folder / "run [1] + 100% é*", *first_pages, bare=bare)
    late_page = search_page(
        3, [node("b", "2024-01-09T09:00"), node("c", "2024-01-11T08:00")]
    )
    late_file = save(folder / "run 2" / "pages.json", late_page, bare=bare)
    run_import(10)
    assert ids_of(table.read()) == ["a"]
    (folder / "run 2" / "_SUCCESS").touch()
    with unreadable([first_file]):
        run_import(12)
    with unreadable([first_file, late_file]):
        report = run_import(14)

    assert ids_of(table.read()) == ["a", "c"]
    assert (report.valid_pages, report.invalid_pages) == (2, 1)
    assert collect_rows(Quarantine(table).read(), "status") == [("api_error",)]


def test_inventory_skips_file_listing_for_processed_deliveries(spark, table, folder):
    def count_listed_files():
        metrics = spark._jvm.org.apache.spark.metrics.source.HiveCatalogMetrics
        return metrics.METRIC_FILES_DISCOVERED().getCount()

    for page_id in range(200):
        save(
            folder / "old" / f"{page_id}.json",
            search_page(page_id, [node("a", "2024-01-01")]),
        )
    (folder / "old" / "_SUCCESS").touch()
    archive = PageDeliveries(spark, str(folder))
    register = PageRegister(table)
    initial_count = count_listed_files()
    register.inventory(archive)
    write_delivery(folder / "new")
    count_before_rerun = count_listed_files()
    assert collect_rows(register.inventory(archive)) == [
        ("new", 0, 0, 0, None, None, 0),
        ("old", 200, 0, 0, date(2024, 1, 1), date(2024, 1, 1), 1),
    ]
    assert (
        count_listed_files() - count_before_rerun < 20
        and count_before_rerun - initial_count >= 200
    )


def test_delivery_is_reprocessed_when_success_marker_changes(table, folder, capsys):
    def run_cli(*args):
        assert main([*args, str(folder), "--database", table.database]) == 0

    write_delivery(folder / "run", search_page(1, [node("a", "2024-01-01")]))
    run_cli("inventory")
    assert "2024-01-01" in capsys.readouterr().out
    save(folder / "run" / "more.json", search_page(2, [node("b", "2024-01-09T08:00")]))
    os.utime(folder / "run" / "_SUCCESS", (1, 1))
    run_cli("import-pull-requests", "--deliveries", "--end", "2024-01-10")
    assert ids_of(table.read()) == ["b"]
