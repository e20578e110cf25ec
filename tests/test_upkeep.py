"""Tests that incremental mart updates match a full build and process only the affected data."""

from __future__ import annotations

from datetime import date

import pytest

from shipmeter import nightly
from shipmeter.functions.pull_request import DEFAULT_RULE, ReleaseRule
from shipmeter.marts import deploys, lead_time
from shipmeter.marts.publish import OUTPUTS, publish_marts, update_marts
from shipmeter.marts.reorganise import BRIDGE, TEAM_MARTS
from shipmeter.marts.stored import get_affected_dates
from shipmeter.operators.teams import teams_to_show
from shipmeter.periods import Period
from shipmeter.schemas import TEAMS
from shipmeter.session import run_concurrently
from shipmeter.sources.archives import PageFiles
from shipmeter.sources.fact_table import FactTable
from shipmeter.sources.tables import Table
from tests import builders
from tests.builders import (
    API_ERROR,
    Stopped,
    node,
    pull_request,
    collect_rows,
    search_page,
    team,
)
from tests.files import list_table_files, unreadable

MARTS = [name for name in OUTPUTS if name != BRIDGE]
FIRST_TODAY = date(2024, 6, 10)


class Warehouse:
    """Test warehouse with two teams, releases in January, March and June, and published marts."""

    def __init__(self, spark, database):
        self.spark, self.database = spark, database
        self.facts = FactTable(spark, f"{database}.pull_requests")
        self.facts.replace(
            self.releases(api=["01-05", "03-01", "06-01"], web=["01-06", "06-08"])
        )
        Table(spark, f"{database}.teams_to_show").replace(
            teams_to_show(spark, ["alpha", "beta"])
        )
        self.set_teams(alpha=["api"], beta=["web"])
        publish_marts(spark, database, database, FIRST_TODAY)

    def releases(self, **days_by_repo):
        rows = (
            pull_request(
                day, f"2024-{day}T12:00", "2024-01-01", repo, title="Release 1"
            )
            for repo in days_by_repo
            for day in days_by_repo[repo]
        )
        return builders.facts(self.spark, *rows)

    def set_teams(self, **repos_by_team):
        rows = [team(name, *repos) for name, repos in repos_by_team.items()]
        Table(self.spark, f"{self.database}.teams").replace(
            builders.make_df(self.spark, rows, TEAMS)
        )

    def update(self, today=FIRST_TODAY, rule=DEFAULT_RULE):
        update_marts(self.spark, self.database, self.database, today, rule)

    def files(self, *names):
        return {
            f
            for name in names
            for f in list_table_files(self.spark, f"{self.database}.{name}")
        }

    def assert_equals_full_build(self, today=FIRST_TODAY, rule=DEFAULT_RULE):
        facts = self.facts.read()
        bridge = self.spark.table(f"{self.database}.{BRIDGE}")
        expected = run_concurrently(
            self.spark,
            lambda: collect_rows(lead_time.process_time_history(facts)),
            lambda: collect_rows(lead_time.process_time_by_team_name(facts, bridge)),
            lambda: collect_rows(
                lead_time.process_time_history_by_team_name(facts, bridge)
            ),
            lambda: collect_rows(deploys.deploy_count(facts, today, rule=rule)),
            lambda: collect_rows(
                deploys.deploy_count_by_team_name(facts, bridge, today, rule=rule)
            ),
        )
        for name, rows in zip(MARTS, expected, strict=True):
            assert (
                collect_rows(self.spark.table(f"{self.database}.{name}")) == rows
            ), name


@pytest.fixture
def warehouse(spark, database):
    return Warehouse(spark, database)


def test_daily_update_reads_and_writes_only_affected_windows(warehouse):
    today = date(2024, 6, 13)
    warehouse.facts.replace_range(
        warehouse.releases(api=["06-12"]), Period.of(today=today)
    )
    unaffected_files = {
        f for f in warehouse.files("pull_requests", *MARTS) if "=2024-06" not in f
    }
    with unreadable(unaffected_files):
        warehouse.update(today)
    files_after_update = warehouse.files("pull_requests", *MARTS)
    assert unaffected_files < files_after_update
    warehouse.assert_equals_full_build(today)
    warehouse.update(today)
    assert warehouse.files("pull_requests", *MARTS) == files_after_update


def test_repository_reassignment_rewrites_only_affected_team_partitions(
    spark, warehouse
):
    def get_team_files(name):
        marts = (spark.table(f"{warehouse.database}.{mart}") for mart in TEAM_MARTS)
        file_dfs = (
            df.filter(df.teamName == name).selectExpr("input_file_name()")
            for df in marts
        )
        return {file for df in file_dfs for (file,) in df.collect()}

    unaffected = get_team_files("alpha") | warehouse.files(
        "process_time_history", "deploy_count"
    )
    warehouse.set_teams(alpha=["api"], beta=["web", "api"])
    warehouse.update()
    assert unaffected < warehouse.files(*MARTS)
    warehouse.assert_equals_full_build()


@pytest.mark.usefixtures("no_broadcasts")
def test_update_applies_all_pending_changes_after_interruption(
    warehouse, stop_at_statement
):
    warehouse.facts.delete_range(Period.of("2024-05-01", "2024-06-30"))
    warehouse.facts.append(warehouse.releases(web=["01-20", "02-27"], lib=["03-09"]))
    warehouse.set_teams(alpha=["api"], beta=["lib"])
    stop_at_statement(9)
    with pytest.raises(Stopped):
        warehouse.update(date(2024, 3, 20))
    warehouse.set_teams(alpha=["api"], beta=["web", "lib"])
    warehouse.update(date(2024, 3, 15))
    warehouse.assert_equals_full_build(date(2024, 3, 15))


def test_rule_change_and_fact_table_truncation_propagate_to_marts(warehouse):
    rule = ReleaseRule(branches=("production",))
    warehouse.update(rule=rule)
    assert not warehouse.files("deploy_count", "deploy_count_by_team_name")
    warehouse.facts.replace(warehouse.releases())
    warehouse.update(rule=rule)
    assert not warehouse.files(*MARTS)


def test_nightly_refresh_recovers_from_interruption_and_advances_date_when_import_fails(
    spark, warehouse, tmp_path, monkeypatch
):
    def run_refresh(day, body):
        search_params = dict.fromkeys(
            ("merged_from", "merged_to"), f"2024-06-{day - 1}T12:00:00Z"
        )
        (tmp_path / "pages").mkdir(exist_ok=True)
        page = builders.as_json(search_page(day, body, **search_params))
        (tmp_path / "pages" / f"{day}.json").write_text(page)
        archive = PageFiles(spark, str(tmp_path / "pages"))
        databases = [warehouse.database] * 2
        return nightly.run_nightly_refresh(
            archive, *databases, today=date(2024, 6, day)
        )

    def raise_stopped(*_):
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(nightly, "update_marts", raise_stopped)
        run_refresh(
            11, [node("new", "2024-06-10T12:00", repo="api", title="Release 2")]
        )
    report = run_refresh(12, API_ERROR)
    assert not report.import_ok and report.found.failed_requests == 1
    counts = collect_rows(
        spark.table(f"{warehouse.database}.deploy_count"), "date", "deploy_count"
    )
    assert counts[-1] == (date(2024, 6, 12), 3)
    warehouse.assert_equals_full_build(date(2024, 6, 12))


@pytest.mark.parametrize(
    ("changed", "old_end", "end", "expected"),
    [
        ([3], 20, 20, [3, 4, 5]),
        ([19], 20, 20, [19, 20]),
        ([], 20, 22, [21, 22]),
        ([20], 20, 17, [18, 19, 20]),
        ([9], None, 9, [9]),
        ([9], None, None, []),
    ],
)
def test_get_affected_dates(changed, old_end, end, expected):
    def to_date(day):
        return day and date(2024, 1, day)

    assert get_affected_dates(
        [*map(to_date, changed)], 2, to_date(old_end), to_date(end)
    ) == set(map(to_date, expected))
