"""Tests for reports, using small inputs and hand-calculated expected results."""

from __future__ import annotations

from datetime import date

import pytest

from shipmeter.analytics import contributors, ownership
from shipmeter.analytics.incidents import downtime_by_team, release_incidents_by_team
from shipmeter.analytics.influence import repository_influence_on_lead_time
from shipmeter.analytics.lead_time import lead_time_against_merge_day
from shipmeter.analytics.quality import reindex_diff
from shipmeter.analytics.releases import branch_chain_to_trunk
from shipmeter.analytics.stability import change_failure_rate_by_team
from shipmeter.analytics.team_activity import team_deploy_calendar
from shipmeter.ingest.edits import store_edit_history
from shipmeter.ingest.search_audit import search_chain_audit, uncovered_merge_ranges
from shipmeter.periods import to_instant
from shipmeter.plans.analytics import approx_lead_time_from_daily_summaries
from shipmeter.schemas import INCIDENTS, SEARCH_PAGES, TEAMS
from shipmeter.sources.listings import Listings
from shipmeter.sources.tables import Table
from tests import builders
from tests.builders import (
    API_ERROR,
    facts,
    make_df,
    node,
    pull_request,
    collect_rows,
    search_page,
    team,
)

JANUARY, FEBRUARY, MARCH, APRIL = (date(2024, month, 1) for month in range(1, 5))


@pytest.fixture
def owners(spark):
    team_repos = [("alpha", "acme/api"), ("alpha", "acme/web"), ("alpha", "acme/docs")]
    return make_df(spark, team_repos, "teamName string, repositoryNameWithOwner string")


def by(login, merged="2024-01-01", repo="acme/api", kind="User"):
    return pull_request(
        login, merged, repo=repo, author={"login": login, "typename": kind}
    )


def taking(hours, repo="acme/api"):
    return pull_request(f"{hours:02}h", f"2024-01-01T{hours:02}:00", "2024-01-01", repo)


def make_incidents(spark, tickets):
    rows = [
        (
            incident_id,
            repo,
            to_instant(f"2024-{opened}"),
            resolved and to_instant(f"2024-{resolved}"),
        )
        for incident_id, (repo, opened, resolved) in enumerate(tickets)
    ]
    return make_df(spark, rows, INCIDENTS)


def test_change_failure_rate_counts_only_trunk_fixes_within_window(spark, owners):
    df = facts(
        spark,
        *(
            pull_request("r", f"2024-01-{day:02}", title="Release 1")
            for day in (1, 10, 20, 21)
        ),
        pull_request("fails the 1st", "2024-01-01T03:00", title="Revert it"),
        pull_request(
            "other branch", "2024-01-10T01:00", title="Revert it", baseRefName="develop"
        ),
        pull_request("too late", "2024-01-12T00:00:01", labelNames=["hotfix"]),
        pull_request("fails the 21st only", "2024-01-21T05:00", labelNames=["hotfix"]),
    )
    assert collect_rows(change_failure_rate_by_team(df, owners)) == [
        ("alpha", JANUARY, 4, 4.0, 2, 0.5)
    ]


def test_days_without_merges_are_not_counted_as_active_days_since_deploy(spark, owners):
    df = facts(
        spark,
        pull_request("release", "2024-01-01", title="Release 1"),
        pull_request("elsewhere", "2024-01-03", repo="acme/other"),
    )
    assert collect_rows(team_deploy_calendar(df, owners, date(2024, 1, 3))) == [
        (date(2024, 1, 1), "alpha", 1, 0, True, 0),
        (date(2024, 1, 2), "alpha", 0, 1, False, 0),
        (date(2024, 1, 3), "alpha", 0, 2, True, 1),
    ]


def test_ramp_up_requires_history_for_new_cohorts_and_includes_inactive_months(spark):
    df = facts(
        spark,
        *(by("sam"), by("kim", "2024-01-02"), by("tidy", "2024-02-01", kind="Bot")),
        *(by("lee", "2024-04-01"), by("sam", "2024-04-02"), by("sam", "2024-04-03")),
    )
    result = contributors.contributor_ramp_up(df, history_days=3).drop("hours_median")
    assert collect_rows(result) == [
        (JANUARY, JANUARY, 2, False, 2, 2),
        (JANUARY, FEBRUARY, 2, False, 0, 0),
        (JANUARY, APRIL, 2, False, 1, 2),
        (APRIL, APRIL, 1, True, 1, 1),
    ]


def test_contributor_concentration_counts_authors_covering_half_of_merges(spark):
    df = facts(spark, *map(by, "aaabbccd"), by("tidy", kind="Bot"))
    assert collect_rows(contributors.contributor_concentration(df)) == [
        ("acme/api", 8, 4, 0.375, 2)
    ]


def test_suggests_authors_team_as_owner_of_unowned_repository(spark):
    teams_df = make_df(
        spark, [team("alpha", "acme/api"), team("beta", "acme/web")], TEAMS
    )
    owned_prs = (
        by("sam"),
        by("sam"),
        by("sam", repo="acme/web"),
        by("kim", repo="acme/web"),
    )
    unowned_prs = (by(login, repo="acme/new") for login in ("sam", "kim", "kim", "lee"))
    df = facts(spark, *owned_prs, *unowned_prs, by("lee", repo="acme/solo"))
    assert collect_rows(contributors.suggest_repository_owners(df, teams_df)) == [
        ("acme/new", 4, "beta", 0.5),
        ("acme/solo", 1, None, None),
    ]


def test_flags_daily_lead_time_outliers_as_slow(spark):
    result = lead_time_against_merge_day(facts(spark, *map(taking, (1, 2, 3, 4, 8))))
    assert set(
        collect_rows(result, "pr_count", "hours_25pctile", "hours_75pctile")
    ) == {(5, 2, 4)}
    assert collect_rows(result.filter("is_slow"), "id") == [("08h",)]


def test_repository_influence_is_leave_one_out_median_difference(spark, owners):
    null_lead_time_pr = pull_request("untimed", "2024-01-05", repo="acme/docs")
    only_february_pr = pull_request("alone", "2024-02-01T06:00", "2024-02-01")
    df = facts(
        spark,
        *map(taking, (1, 2, 4)),
        taking(4, "acme/web"),
        taking(20, "acme/web"),
        null_lead_time_pr,
        only_february_pr,
    )
    assert collect_rows(
        repository_influence_on_lead_time(df, owners).drop("teamName")
    ) == [
        (JANUARY, "acme/api", 3, 4.0, 12.0, -8.0),
        (JANUARY, "acme/docs", 1, 4.0, 4.0, 0.0),
        (JANUARY, "acme/web", 2, 4.0, 2.0, 2.0),
        (FEBRUARY, "acme/api", 1, 6.0, None, None),
    ]


def test_merges_adjacent_and_overlapping_incidents_across_months(spark, owners):
    tickets = [
        ("acme/api", "01-31T20:00", "01-31T23:00"),
        ("acme/web", "01-31T23:00", "02-01T02:00"),
        ("acme/api", "02-01T01:00", "02-01T01:30"),
        ("acme/api", "02-10T10:00", "02-10T09:00"),
        ("acme/API", "02-11T00:00", "02-12T00:00"),
        ("acme/web", "02-29T23:30", None),
    ]
    assert collect_rows(
        downtime_by_team(make_incidents(spark, tickets), owners, MARCH)
    ) == [
        ("alpha", JANUARY, 1, 4.0, 6.0),
        ("alpha", FEBRUARY, 2, 2.5, 6.0),
    ]


def test_release_with_multiple_incidents_is_counted_once(spark, owners):
    releases = (
        pull_request("r", f"2024-01-{day}", title="Release 1")
        for day in (10, 10, 15, 20, 25)
    )
    tickets = [
        ("acme/api", "01-10T01:00", "01-10T02:00"),
        ("acme/api", "01-10T01:30", "01-10T04:00"),
        ("acme/api", "01-15T01:00", None),
        ("acme/api", "01-22T00:00", "01-23T00:00"),
    ]
    result = release_incidents_by_team(
        facts(spark, *releases), make_incidents(spark, tickets), owners
    )
    assert collect_rows(result) == [("alpha", JANUARY, 4, 3.0, 2, 0.5)]


def test_traces_stacked_pull_requests_to_trunk_merge(spark):
    def make_pr(pr_id, day, head, base):
        return pull_request(
            pr_id, f"2024-01-0{day}", headRefName=head, baseRefName=base
        )

    df = facts(
        spark,
        make_pr("a", 1, "part", "feature"),
        make_pr("b", 2, "feature", "develop"),
        make_pr("c", 3, "develop", "main"),
        make_pr("d", 4, "late", "develop"),
    )
    assert collect_rows(branch_chain_to_trunk(df), "id", "hops", "trunk_id") == [
        ("a", 2, "c"),
        ("b", 1, "c"),
        ("c", 0, "c"),
        ("d", 0, None),
    ]


def test_reindex_diff_reports_added_removed_and_changed_rows(spark):
    unchanged, removed, changed, added = (
        pull_request(pr_id, "2024-01-01") for pr_id in ("same", "lost", "edited", "new")
    )
    staged_df = facts(
        spark, unchanged, {**changed, "title": "Other", "labelNames": None}, added
    )
    assert collect_rows(
        reindex_diff(facts(spark, unchanged, unchanged, removed, changed), staged_df)
    ) == [
        ("edited", "changed", 1, 1, ["title", "labelNames"]),
        ("lost", "only_live", 1, 0, []),
        ("new", "only_staged", 0, 1, []),
        ("same", "same", 2, 1, []),
    ]


def test_regained_ownership_starts_new_validity_period(spark):
    teams = [team("alpha", "acme/api")]
    snapshots = [
        (JANUARY, teams),
        ("2024-01-15", API_ERROR),
        (FEBRUARY, teams),
        (MARCH, []),
        (APRIL, teams),
    ]
    history_df = ownership.ownership_history(
        Listings(builders.team_pages(spark, *snapshots))
    )
    assert collect_rows(history_df, "valid_from", "valid_to") == [
        (to_instant(JANUARY), to_instant(MARCH)),
        (to_instant(APRIL), None),
    ]


def test_reverting_to_previous_state_creates_new_version(spark, database):
    titles = ["Change", "Change", "Release 1", "Change"]
    pages = [
        search_page(
            month,
            [node("a", "2024-01-01", title=title)],
            fetched_at=to_instant(date(2024, month, 1)),
        )
        for month, title in enumerate(titles, 1)
    ]
    table = Table(spark, f"{database}.history")
    store_edit_history(make_df(spark, pages, SEARCH_PAGES), table)
    assert collect_rows(
        table.read(), "version", "valid_to", "changed_columns", "is_release"
    ) == [
        (1, to_instant(MARCH), [], False),
        (2, to_instant(APRIL), ["title"], True),
        (3, None, ["title"], False),
    ]


def test_incomplete_pagination_reports_ranges_to_refetch(spark):
    hours_by_search = {1: ("00", "06"), 2: ("04", "10"), 3: ("10", "12")}
    page_cursors = [
        (1, None, "a"),
        (1, "a", None),
        (2, None, "lost"),
        (2, "b", None),
        (3, None, "c"),
        (3, "c", "c"),
    ]
    pages = []
    for page_id, (search_id, cursor, next_cursor) in enumerate(page_cursors):
        start, end = (
            to_instant(f"2024-01-01T{hour}:00") for hour in hours_by_search[search_id]
        )
        request = {
            "search_id": search_id,
            "after_cursor": cursor,
            "merged_from": start,
            "merged_to": end,
        }
        pages.append(
            search_page(page_id, builders.search_body([{}], next_cursor), **request)
        )
    pages_df = make_df(spark, pages, SEARCH_PAGES)
    assert collect_rows(search_chain_audit(pages_df)) == [
        (1, "complete", 2, 2, 0),
        (2, "broken", 1, 1, 1),
        (3, "loop", 2, 2, 0),
    ]
    assert collect_rows(uncovered_merge_ranges(pages_df)) == [
        (JANUARY, to_instant("2024-01-01T06:00"), to_instant("2024-01-01T12:00"))
    ]


@pytest.mark.parametrize("grain", ["day", "month"])
def test_computes_team_quantiles_from_stored_summaries(spark, tmp_path, grain):
    tables = {
        "pull_requests": [
            pull_request(
                "a",
                f"2024-0{1 + hours % 3}-01T{hours:02}:00",
                f"2024-0{1 + hours % 3}-01",
            )
            for hours in range(11)
        ],
        "teams": [team("alpha", "acme/api")],
        "teams_to_show": [("alpha",)],
    }
    snapshot_dir = builders.write_snapshot(tmp_path, tables)
    result = approx_lead_time_from_daily_summaries(spark, snapshot_dir, grain)
    assert collect_rows(result) == [("alpha", JANUARY, 11, 5.0, 9.0)]
