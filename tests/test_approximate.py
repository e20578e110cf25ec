"""Compare sketch-based estimates with exact values on groups that exceed sketch capacity."""

from __future__ import annotations

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipmeter.analytics import approximate
from shipmeter.periods import to_instant
from tests.builders import facts, make_df, pull_request, collect_rows


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(6)
    start = to_instant("2024-03-10")
    records = []
    for i in range(20_000):
        merged_at = start + timedelta(days=i % 45)
        committed_at = merged_at - timedelta(seconds=int(rng.lognormal(10, 2)) - 600)
        author = {
            "login": f"dev {rng.zipf(1.2)}" if i % 9 else None,
            "typename": "User",
        }
        committed_at = committed_at if i % 11 else None
        records.append(
            pull_request("pr", merged_at, committed_at, f"acme/{i % 7}", author=author)
        )
    return [*records, pull_request("no lead time", "2024-12-01", repo="acme/0")]


@pytest.fixture(scope="module")
def pull_requests(spark, rows):
    bot_pr = pull_request(
        "bot", "2024-12-30", author={"login": "tidy", "typename": "Bot"}
    )
    return facts(spark, *rows, bot_pr).repartition(4, F.xxhash64("firstCommittedAt"))


def build_expected_windows(rows):
    max_date = max(row["mergedAt"] for row in rows).date()
    windows = {}
    for row in rows:
        for day_offset in range(29):
            windows.setdefault(
                row["mergedAt"].date() + timedelta(day_offset), []
            ).append(row)
    return sorted(item for item in windows.items() if item[0] <= max_date)


def assert_within_rank_error(estimated_hours, rows, quantile, rank_error):
    lead_times = (
        row["mergedAt"] - row["firstCommittedAt"]
        for row in rows
        if row["firstCommittedAt"]
    )
    sorted_hours = sorted(lead_time / timedelta(hours=1) for lead_time in lead_times)
    if not sorted_hours:
        assert estimated_hours is None
        return
    min_rank = max(0, math.floor((quantile - rank_error) * len(sorted_hours)) - 1)
    max_rank = min(
        len(sorted_hours) - 1, math.ceil((quantile + rank_error) * len(sorted_hours))
    )
    assert sorted_hours[min_rank] <= estimated_hours <= sorted_hours[max_rank]


def test_rolling_median_is_within_two_percent_rank_error(rows, pull_requests):
    result = collect_rows(approximate.approx_process_time_history(pull_requests))
    for (day, count, median), (window_end, window_rows) in zip(
        result, build_expected_windows(rows), strict=True
    ):
        assert (day, count) == (window_end, len(window_rows))
        assert_within_rank_error(median, window_rows, 0.5, 0.02)


def test_contributor_estimates_are_within_five_percent(rows, pull_requests):
    result = collect_rows(approximate.approx_active_contributors(pull_requests))
    for (day, count, *estimates), (window_end, window_rows) in zip(
        result, build_expected_windows(rows), strict=True
    ):
        developers = {row["author"]["login"] for row in window_rows} - {None}
        repositories = {row["repository"]["nameWithOwner"] for row in window_rows}
        assert (day, count) == (window_end, len(window_rows))
        assert estimates == pytest.approx(
            [len(developers), len(repositories)], rel=0.05
        )


def test_team_quantiles_from_daily_summaries_are_within_rank_error(
    spark, rows, pull_requests
):
    repos_by_team = {"alpha": {"acme/0", "acme/1", "acme/2"}, "beta": {"acme/2"}}
    pairs = [(team, repo) for team, repos in repos_by_team.items() for repo in repos]
    owners_df = make_df(spark, pairs, "teamName string, repositoryNameWithOwner string")
    summaries_df = approximate.daily_lead_time_summaries(pull_requests)
    result = collect_rows(
        approximate.team_lead_time_from_summaries(summaries_df, owners_df)
    )
    assert len(result) == 5
    for team, quarter, count, median, p90 in result:
        group_rows = [
            row
            for row in rows
            if row["repository"]["nameWithOwner"] in repos_by_team[team]
            and 0 <= row["mergedAt"].month - quarter.month < 3
        ]
        assert count == len(group_rows)
        assert_within_rank_error(median, group_rows, 0.5, 0.03)
        assert_within_rank_error(p90, group_rows, 0.9, 0.03)
