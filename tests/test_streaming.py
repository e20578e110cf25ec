"""Tests for streaming jobs with late data, duplicates, restarts and replayed micro-batches."""

from __future__ import annotations

import itertools
from datetime import date
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from shipmeter.ingest.quarantine import Quarantine
from shipmeter.marts.deploys import deploy_count_by_team_name
from shipmeter.marts.lead_time import process_time_history
from shipmeter.periods import to_instant
from shipmeter.schemas import INCIDENTS, PULL_REQUESTS, SEARCH_PAGES
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.pages import stream_page_files
from shipmeter.sources.tables import Table
from shipmeter.streaming import batches, incidents, metrics, pull_requests
from tests import builders
from tests.builders import (
    API_ERROR,
    Stopped,
    facts,
    node,
    pull_request,
    collect_rows,
    search_page,
)

BOT = {"login": "tidy", "typename": "Bot"}


@pytest.fixture(autouse=True)
def stop_before_the_first_commit(monkeypatch):
    """Fail each job after its first batch so Spark replays it, and process later batches twice."""
    failed_batch_ids = set()

    def run_available(stream, process_batch, *args):
        def process_with_replay(batch_df, batch_id):
            process_batch(batch_df, batch_id)
            if not failed_batch_ids:
                failed_batch_ids.add(batch_id)
                raise Stopped
            if batch_id > 0:
                process_batch(batch_df, batch_id)

        batches.run_available(stream, process_with_replay, *args)

    for module in (incidents, metrics, pull_requests):
        monkeypatch.setattr(module, "run_available", run_available)


@pytest.fixture
def feed(spark, database, tmp_path):
    """Run a job after writing each input batch, reusing one checkpoint, and read its final table."""

    def run_batches(job, first_batch, *later_batches):
        def run_job():
            stream = batches.stream_parquet_files(
                spark, str(tmp_path / "merges"), PULL_REQUESTS, 1
            )
            return job(stream, f"{database}.result", str(tmp_path / "checkpoint"))

        def write_batch(rows):
            facts(spark, *rows).coalesce(1).write.mode("append").parquet(
                str(tmp_path / "merges")
            )

        write_batch(first_batch)
        with pytest.raises(StreamingQueryException, match="Stopped"):
            run_job()
        for rows in later_batches:
            write_batch(rows)
            table = run_job()
        return table.read()

    return run_batches


def test_daily_merges_deduplicate_within_and_across_batches(feed):
    bot_pr = pull_request("a", "2024-06-01", author=BOT)
    late_pr = pull_request("b", "2019-01-01")
    human_duplicate = pull_request("a", "2024-06-01")
    result = feed(
        metrics.stream_daily_merges, [bot_pr, bot_pr], [late_pr, human_duplicate]
    )
    assert collect_rows(result, "date", "pr_count", "human_count") == [
        (date(2019, 1, 1), 1, 1),
        (date(2024, 6, 1), 1, 1),
    ]


def test_stream_fails_to_resume_when_target_table_is_missing(spark, feed):
    run_counter = itertools.count()

    def run_job(stream, table_name, checkpoint_dir):
        if next(run_counter) == 2:
            Table(spark, table_name).drop()
        return metrics.stream_daily_merges(stream, table_name, checkpoint_dir)

    with pytest.raises(StreamingQueryException, match="is gone"):
        feed(run_job, *([pull_request(pr_id, "2024-06-01")] for pr_id in "abc"))


def test_streaming_lead_time_history_matches_batch_mart(spark, feed):
    repeated_pr = pull_request("a", "2024-02-01", "2024-01-31")
    input_batches = [
        [repeated_pr],
        [
            pull_request("late", "2024-01-20", "2024-01-01"),
            repeated_pr,
            pull_request("b", "2024-02-01"),
        ],
        [pull_request("bot", "2024-09-01", author=BOT)],
        [pull_request("much later", "2024-05-01", "2024-04-01")],
    ]
    result = feed(metrics.stream_process_time_history, *input_batches)
    all_facts_df = facts(spark, *(row for rows in input_batches for row in rows))
    assert collect_rows(result) == collect_rows(process_time_history(all_facts_df))


def test_streaming_deploy_counts_match_batch_mart(spark, feed):
    owners = [("alpha", "acme/api"), ("alpha", "acme/web"), ("beta", "acme/web")]
    bridge_df = builders.make_df(
        spark, owners, "teamName string, repositoryNameWithOwner string"
    )
    first_pr = pull_request("a", "2024-02-01", title="Release 2")
    late_pr = pull_request("b", "2024-01-20", repo="acme/web", title="Release 1")

    def run_job(stream, *sink_args):
        return metrics.stream_deploy_count_by_team(
            stream, bridge_df, *sink_args, "month"
        )

    today = date(2024, 2, 25)
    columns = ("date", "teamName", "deploy_count")
    result = metrics.drop_future_dates(
        feed(run_job, [first_pr], [late_pr, first_pr]), today
    )
    mart_df = deploy_count_by_team_name(
        facts(spark, first_pr, late_pr, first_pr), bridge_df, today
    )
    assert collect_rows(result, *columns) == collect_rows(mart_df, *columns)


@pytest.mark.parametrize("compact_every", [2, 50])
def test_late_release_clears_only_changes_merged_by_release_time(feed, compact_every):
    changes = [pull_request(f"change {day}", f"2024-01-0{day}") for day in (1, 3, 5)]
    unreleased = pull_request("never", "2024-01-02", repo="acme/web")
    release = pull_request("release", "2024-01-03", title="Release 1")
    job = partial(metrics.stream_unreleased_changes, compact_every=compact_every)
    result = feed(job, [*changes, unreleased], [release], changes)
    assert collect_rows(result) == [
        ("acme/api", to_instant("2024-01-03"), 1, to_instant("2024-01-05")),
        ("acme/web", None, 1, to_instant("2024-01-02")),
    ]


def test_late_release_updates_incident_attribution(spark, feed, tmp_path):
    opened_at = to_instant("2024-02-01T06:00")
    ticket_batches = iter(
        [[(1, "acme/api"), (2, None)], [(3, "acme/web")], [(4, "acme/api")]]
    )

    def run_job(merge_stream, *sink_args):
        rows = [(*ticket, opened_at, None) for ticket in next(ticket_batches)]
        input_dir = str(tmp_path / "incidents")
        builders.make_df(spark, rows, INCIDENTS).coalesce(1).write.mode(
            "append"
        ).parquet(input_dir)
        incident_stream = batches.stream_parquet_files(spark, input_dir, INCIDENTS, 1)
        return incidents.stream_incident_suspects(
            merge_stream, incident_stream, *sink_args
        )

    def make_release(pr_id, merged_at, repo="acme/api"):
        return pull_request(pr_id, merged_at, repo=repo, title="Release 1")

    result = feed(
        run_job,
        [
            make_release("first", "2024-01-31T07:00"),
            make_release("a day before", "2024-01-31T06:00", "acme/web"),
        ],
        [
            make_release("b", "2024-01-31T23:00"),
            make_release("after", "2024-02-01T06:00:01"),
        ],
        [
            make_release("a", "2024-01-31T23:00"),
            pull_request("no release", "2024-02-01T05:00"),
        ],
    )
    assert collect_rows(result, "incident_id", "release_id") == [
        (1, "a"),
        (2, None),
        (3, "a day before"),
        (4, "a"),
    ]


def test_late_page_upserts_without_overwriting_newer_records(spark, database, tmp_path):
    table = FactTable(spark, f"{database}.pull_requests")
    input_dir = tmp_path / "pages"
    imported_prs = pull_request("imported", "2023-01-01"), pull_request(
        "b", "2023-02-01"
    )
    table.replace(facts(spark, *imported_prs))
    input_dir.mkdir()

    def write_page(page_id, fetched_at, body):
        page = search_page(page_id, body, fetched_at=to_instant(fetched_at))
        (input_dir / f"{page_id}.json").write_text(builders.as_json(page))

    def run_job():
        page_stream = stream_page_files(spark, str(input_dir), SEARCH_PAGES, 2)
        pull_requests.stream_pull_requests(
            page_stream, table, str(tmp_path / "checkpoint")
        )

    write_page(1, "2024-06-02", [node("a", "2024-05-01", title="Newer")])
    write_page(2, "2024-06-02", API_ERROR)
    with pytest.raises(StreamingQueryException, match="Stopped"):
        run_job()
    write_page(
        3, "2024-06-01", [node(pr_id, "2019-01-01", title="Older") for pr_id in "ab"]
    )
    run_job()
    stored_rows = collect_rows(table.read(), "id", "title")
    assert stored_rows == [("a", "Newer"), ("b", "Older"), ("imported", "Change")]
    assert collect_rows(Quarantine(table).read(), "page_id", "status") == [
        (2, "api_error")
    ]
