"""The marts on seven pull requests whose results were worked out by hand."""

from __future__ import annotations

from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from shipmeter.functions.pull_request import ReleaseRule
from shipmeter.marts import deploys, lead_time
from shipmeter.operators.teams import teams_repositories_relation, teams_to_show
from shipmeter.periods import Period, utc_today
from shipmeter.plans import marts as plans
from shipmeter.schemas import PULL_REQUEST_COLUMNS, TEAMS
from tests.builders import facts, make_df, sort_rows, pull_request, collect_rows, team

TODAY = date(2021, 3, 7)

# Halfway between 3,599 and 5,400 seconds.
MIDPOINT_HOURS = 4499.5 / 3600

# id, repository, base branch, title, labels, author type, first commit time, merge time
WORKED_EXAMPLE_ROWS = [
    ("pr1", "api", "main", "Release 1.0", [], "User", "01-01T08:30", "01-01T10:00"),
    (
        "pr2",
        "shared",
        "master",
        "【リリース】v2",
        [],
        "User",
        "01-01T23:00",
        "01-01T23:59:59",
    ),
    (
        "pr3",
        "web",
        "main",
        "Bump deps",
        ["release"],
        "Bot",
        "01-01T20:00",
        "01-02T00:00",
    ),
    (
        "pr4",
        "api",
        "develop",
        "Release 1.1",
        ["Release"],
        "User",
        "01-08T12:00",
        "01-09T12:00",
    ),
    (
        "pr5",
        "api",
        "main",
        "Released notes",
        ["RELEASE"],
        "User",
        "01-29T10:30",
        "01-29T09:00",
    ),
    (
        "pr6",
        "ops",
        "main",
        "Ship",
        ["bug", "Release"],
        "User",
        "01-28T06:00",
        "01-30T06:00",
    ),
    ("pr7", "web", "main", "Release 2.0", None, None, None, "03-05T12:00"),
]


@pytest.fixture(scope="module")
def pull_requests(spark):
    rows = (
        pull_request(
            pr_id,
            f"2021-{merged_at}",
            committed_at and f"2021-{committed_at}",
            f"acme/{repo}",
            baseRefName=base,
            title=title,
            labelNames=labels,
            author=author_type and {"login": "sam", "typename": author_type},
        )
        for pr_id, repo, base, title, labels, author_type, committed_at, merged_at in WORKED_EXAMPLE_ROWS
    )
    return facts(spark, *rows)


@pytest.fixture(scope="module")
def relation(spark):
    teams = [
        team("alpha", "acme/api", "acme/shared"),
        team("beta", "acme/web", "acme/shared"),
        team("gamma", "acme/ops"),
        team("delta"),
    ]
    visible_teams = teams_to_show(spark, ["alpha", "beta", "delta"])
    return teams_repositories_relation(make_df(spark, teams, TEAMS), visible_teams)


def expand_date_ranges(*date_ranges):
    """Expand each `(start, end, *values)` tuple into one row per date in the inclusive range."""
    return sort_rows(
        (day, *values)
        for start, end, *values in date_ranges
        for day in Period.of(f"2021-{start}", f"2021-{end}").days()
    )


def test_bridge_table_contains_only_visible_teams_with_repositories(relation):
    assert collect_rows(relation) == [
        ("alpha", "acme/api"),
        ("alpha", "acme/shared"),
        ("beta", "acme/shared"),
        ("beta", "acme/web"),
    ]


def test_process_time_history(pull_requests):
    assert collect_rows(
        lead_time.process_time_history(pull_requests)
    ) == expand_date_ranges(
        ("01-01", "01-08", 2, MIDPOINT_HOURS),
        ("01-09", "01-28", 3, 1.5),
        ("01-29", "01-29", 4, MIDPOINT_HOURS),
        ("01-30", "01-30", 3, 24),
    )


def test_process_time_by_team_name(pull_requests, relation):
    mart = lead_time.process_time_by_team_name(pull_requests, relation)
    assert mart.columns == ["teamName", "process_time_hour", *PULL_REQUEST_COLUMNS]
    assert collect_rows(mart, "teamName", "id", "process_time_hour") == [
        ("alpha", "pr1", 1),
        ("alpha", "pr2", 0),
        ("alpha", "pr4", 24),
        ("alpha", "pr5", -1),
        ("beta", "pr2", 0),
    ]


def test_process_time_history_by_team_name(pull_requests, relation):
    assert collect_rows(
        lead_time.process_time_history_by_team_name(pull_requests, relation)
    ) == expand_date_ranges(
        ("01-01", "01-08", "alpha", 2, 0.5, 0.25, 0.75, 2, 0.5, 0.25, 0.75),
        ("01-09", "01-16", "alpha", 3, 1, 0.5, 12.5, 1, 24, 24, 24),
        ("01-29", "01-29", "alpha", 4, 0.5, -0.25, 6.75, 1, -1, -1, -1),
        ("01-01", "01-08", "beta", 1, 0, 0, 0, 1, 0, 0, 0),
    )


def test_deploy_count(pull_requests):
    assert collect_rows(
        deploys.deploy_count(pull_requests, TODAY)
    ) == expand_date_ranges(
        ("01-01", "01-01", 2, MIDPOINT_HOURS),
        ("01-02", "01-29", 3, 1.5),
        ("01-30", "01-30", 2, 26),
        ("01-31", "02-27", 1, 48),
        ("03-05", "03-07", 1, None),
    )


def test_deploy_count_by_team_name(pull_requests, relation):
    assert collect_rows(
        deploys.deploy_count_by_team_name(pull_requests, relation, TODAY)
    ) == expand_date_ranges(
        ("01-01", "01-29", "alpha", 2, 0.5, 0.5),
        ("01-01", "01-01", "beta", 1, 0, 0),
        ("01-02", "01-29", "beta", 2, 2, 2),
        ("01-30", "01-30", "beta", 1, 4, 4),
        ("03-05", "03-07", "beta", 1, None, None),
    )


def test_release_rule_and_lookback_are_configurable(pull_requests):
    rule = ReleaseRule(
        branches=("develop", "main"), title_prefixes=("Release 1.",), labels=()
    )
    assert collect_rows(
        deploys.deploy_count(pull_requests, TODAY, lookback=1, rule=rule)
    ) == expand_date_ranges(("01-01", "01-02", 1, 1.5), ("01-09", "01-10", 1, 24))


def test_series_supports_custom_grouping_keys_and_quantiles(pull_requests):
    keys = {"branch": F.col("baseRefName")}
    series = lead_time.process_time_history_by(
        pull_requests, keys, {"slowest": 1}, lookback=1
    )
    assert collect_rows(series.filter("branch = 'main'")) == expand_date_ranges(
        ("01-01", "01-02", "main", 1, 1),
        ("01-29", "01-29", "main", 1, -1),
        ("01-30", "01-30", "main", 2, 48),
    )


def test_deploy_series_ends_on_current_date_by_default(spark):
    run_date = utc_today()
    release = pull_request("pr", run_date - timedelta(2), title="Release 1")
    assert (
        run_date
        <= collect_rows(deploys.deploy_count(facts(spark, release)))[-1][0]
        <= utc_today()
    )


def test_stored_series_is_read_in_descending_date_order(spark, awkward):
    dates = [
        row.date for row in plans.deploy_count_by_team_name(spark, awkward).collect()
    ]
    assert dates[0] > dates[-1]
    assert dates == sorted(dates, reverse=True)
