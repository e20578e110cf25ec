"""Generate a small snapshot with a high proportion of edge cases.

All data is synthetic, and the malformed pages and lines are intentional.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

from shipmeter.periods import to_instant
from tests import builders
from tests.builders import Record

# Boundaries of the periods used by the plans, plus two daylight saving time transitions.
BOUNDARY_TIMES = (
    "2024-03-09T12:00",
    "2024-03-10T10:00",
    "2024-04-02",
    "2024-07-01",
    "2024-07-15T12:00",
    "2024-10-01",
    "2024-10-08",
    "2024-11-03T09:00",
    "2024-11-18",
    "2024-12-19",
    "2024-12-20",
    "2024-12-25",
    "2024-12-31",
    "2025-01-01",
)
REPOSITORIES = (
    *["vantorel/mono"] * 4,
    "vantorel/api",
    "vantorel/API",
    "vantorel/caf\u00e9",
    "vantorel/cafe\u0301",
    "vantorel-labs/api",
    "Vantorel/web",
    "ownerless",
)
TEAM_NAMES = (
    "alpha",
    "Alpha",
    "alpha ",
    "beta",
    "gamma",
    "delta",
    "\uff21",
    "\U0001f680",
)
BRANCHES = (
    "main",
    "main",
    "master",
    "MAIN",
    "ma\u0130n",
    "develop",
    "develop",
    "stack",
)
TITLES = (
    "Release 1",
    "【リリース】2",
    "Released 3",
    "  RELEASE 4",
    "\tRelease 5",
    'Quote " and \\ and \n and \u2028 and \U0001f680',
    "Fix",
    "Revert 6",
    "",
)
AUTHORS = (
    None,
    {"login": None, "typename": None},
    {"login": None, "typename": "User"},
    {"login": None, "typename": "Bot"},
    {"login": "tidy[bot]", "typename": "bot"},
    *({"login": login, "typename": "Bot"} for login in ("tidy", "Tidy")),
    *(
        {"login": login, "typename": "User"}
        for login in ("sam", "Sam", "kim", "lee", "")
    ),
)
LABELS = (
    None,
    [],
    [],
    [None],
    ["bug", "bug", None],
    [None, "release"],
    ["RELEASE"],
    ["bug ", "Bug"],
)
MALFORMED_BODIES = (
    None,
    "",
    " ",
    "<html>made-up outage</html>",
    builders.API_ERROR,
    '{"search":null,"errors":"made up"}',
    '{"search":"text","errors":0}',
    '{"errors":null}',
    '{"search":{"nodes":{}}}',
    '{"Search":{"nodes":[]}}',
    '{"data":{"search":{"nodes":[]}}}',
    '[{"search":{"nodes":[]}}]',
    '{"search":{"nodes":[]}} trailing',
    '{"search":{"nodes":[]}',
    "{'search':{'nodes':[]}}",
    "null",
    "7",
)
MALFORMED_FIELDS = (
    {"title": 5},
    {"additions": "5"},
    {"additions": 5.5},
    {"mergedAt": "soon"},
    {"createdAt": 1700000000},
    {"author": "sam"},
    {"author": {"login": True}},
    {"labelNames": "bug"},
    {"labelNames": ["bug", 1]},
)
RUN_DATES = (
    None,
    None,
    "",
    "2024-02-30",
    "2024-10-01",
    "2024-12-20",
    "2024-07-15T21:00:00+09:00",
)


def write_edge_case_snapshot(folder: Path, seed: int = 1) -> None:
    """Generate all snapshot tables and write them to `folder`."""
    rng = random.Random(seed)
    live = [_random_pull_request(rng) for _ in range(350)]
    edits = [{}, {}, {"title": "Edited"}, {"author": None}, {"labelNames": None}]
    edits += [
        {"repository": {"nameWithOwner": name}}
        for name in ("vantorel/new", "vantorel/api")
    ]
    staged = [{**row, **rng.choice(edits)} for row in rng.choices(live, k=120)]
    tables = {
        "pull_requests": live + rng.choices(live, k=40),
        "pull_requests_reindex": staged
        + [_random_pull_request(rng) for _ in range(30)],
        "teams": [_random_team(rng, name) for name in (*TEAM_NAMES, "alpha", "beta")],
        "teams_to_show": [
            (name,) for name in ("alpha", "alpha", "beta", "\uff21", "closed")
        ],
        "import_runs": [_random_import_run(rng, run_id) for run_id in range(1, 25)],
        "pr_search_pages": _random_search_pages(rng),
        "team_pages": _random_team_pages(rng),
        "pr_load_lines": _random_load_lines(rng),
        "incidents": [_random_incident(rng, incident_id) for incident_id in range(200)],
    }
    builders.write_snapshot(folder, tables)


def _instant(rng: random.Random) -> datetime:
    seconds = rng.choice([0, 0, 1e-6, -1e-6, 0.5, 3600 * rng.randint(-900, 200), 86400])
    tz = timezone(timedelta(minutes=rng.choice([0, 540, -210])))
    return (
        to_instant(rng.choice(BOUNDARY_TIMES)) + timedelta(seconds=seconds)
    ).astimezone(tz)


def _random_pull_request(rng: random.Random) -> Record:
    merged_at = _instant(rng)
    year = 365 * 86400
    seconds = [0, -0.5, 3599.999999, 3600, -5400, year, year + 1e-6, 54 * year]
    lead_time = timedelta(seconds=rng.choice(seconds + rng.sample(range(900_000), 12)))
    many_labels = [f"label {n}" for n in range(rng.choice([99, 100, 101]))]
    return {
        **builders.pull_request(
            f"{rng.choice(['PR', 'pr'])}_{rng.randrange(300)}", merged_at
        ),
        "title": rng.choice(TITLES),
        "author": rng.choice(AUTHORS),
        "createdAt": merged_at
        - timedelta(hours=rng.choice([-30, 0, 5, 30, 200, 2000])),
        "mergedAt": merged_at,
        "additions": rng.choice([0, 8, 9, 98, 99, 998, 999, 9_000_000_000]),
        "firstCommittedAt": merged_at - lead_time if rng.random() < 0.8 else None,
        "repository": {"nameWithOwner": rng.choice(REPOSITORIES)},
        "baseRefName": rng.choice(BRANCHES),
        "headRefName": rng.choice(BRANCHES),
        "reviews": rng.choice(
            [None, *({"totalCount": n} for n in (None, -1, 0, 1, 4))]
        ),
        "labelNames": many_labels if rng.random() < 0.03 else rng.choice(LABELS),
    }


def _random_team(rng: random.Random, name: str | None) -> Record:
    repo_names = rng.choices(
        [*REPOSITORIES, "vantorel/new", "vantorel/idle"], k=rng.randint(1, 3)
    )
    repo_names += [f"vantorel/{name}-{n}" for n in range(rng.choice([0, 0, 0, 98]))]
    nodes = [{"nameWithOwner": repo_name} for repo_name in [*repo_names, None]] + [None]
    connections = [None, {"nodes": None}, {"nodes": []}] + [{"nodes": nodes}] * 9
    return {"name": name, "repositories": rng.choice(connections)}


def _random_incident(rng: random.Random, incident_id: int) -> tuple:
    opened_at = _instant(rng)
    seconds = rng.choice([-60, 0, 1e-6, 0.25, 0.5, 3600, 86400, 86400, 30 * 3600])
    resolved_at = opened_at + timedelta(
        seconds=seconds if incident_id % 50 else 70 * 86400
    )
    is_open = opened_at.month == 12 and rng.random() < 0.1
    return (
        incident_id,
        rng.choice([*REPOSITORIES, None]),
        opened_at,
        None if is_open else resolved_at,
    )


def _random_import_run(rng: random.Random, run_id: int) -> tuple:
    staging_flag = rng.choice([None, "", "0", "true", "1"])
    return (
        run_id,
        _instant(rng),
        rng.choice(RUN_DATES),
        rng.choice(RUN_DATES),
        staging_flag,
    )


def _random_node(rng: random.Random) -> Record | None:
    node = builders.as_node(_random_pull_request(rng))
    commits = [
        rng.choice([None, {"commit": {"authoredDate": _instant(rng)}}])
        for _ in range(3)
    ]
    overrides = [{"id": None}, {"mergedAt": None}, {"mergedAt": "2024-02-30T00:00:00Z"}]
    overrides += [
        {"repository": None},
        {"commits": None},
        {"commits": {"nodes": commits}},
    ]
    return rng.choice(
        [None, {}, *({**node, **override} for override in overrides), *[node] * 20]
    )


def _random_search_pages(rng: random.Random) -> list[Record]:
    cursors = [None, "a", "b", "c"]
    bodies = [
        builders.search_body(
            [_random_node(rng) for _ in range(rng.randint(0, 9))], rng.choice(cursors)
        )
        for _ in range(110)
    ]
    bodies += MALFORMED_BODIES
    rng.shuffle(bodies)
    return [
        builders.search_page(
            page_id,
            body,
            run_id=page_id % 26,
            search_id=page_id % 26,
            merged_from=to_instant(BOUNDARY_TIMES[0])
            + timedelta(hours=4 * (page_id % 26)),
            merged_to=to_instant(BOUNDARY_TIMES[0])
            + timedelta(hours=4 * (page_id % 26) + page_id % 13),
            after_cursor=rng.choice(cursors),
            fetched_at=to_instant(rng.choice(BOUNDARY_TIMES[:3]))
            + timedelta(0, 0, rng.randint(0, 1)),
        )
        for page_id, body in enumerate(bodies)
    ]


def _random_team_pages(rng: random.Random) -> list[tuple]:
    pages = list(
        zip(BOUNDARY_TIMES[4::4], [None, builders.API_ERROR, '{"organization":'])
    )
    for listed_at in BOUNDARY_TIMES[::2] * 2:
        nodes = [
            _random_team(rng, name) for name in rng.choices([*TEAM_NAMES, None], k=6)
        ]
        pages.append((listed_at, builders.team_body([None, *nodes])))
    rng.shuffle(pages)
    return [
        (page_id, to_instant(listed_at), body)
        for page_id, (listed_at, body) in enumerate(pages)
    ]


def _random_load_lines(rng: random.Random) -> list[tuple]:
    def build_line(fields: Record) -> str:
        record = {**_random_pull_request(rng), **fields}
        del record[rng.choice(["url", "reviews", "firstCommittedAt", "number"])]
        return builders.as_json(record, ensure_ascii=rng.random() < 0.5)

    overrides = [
        {},
        {"mergedAt": None},
        {"changedFiles": 2, "locked": False, "milestone": None, "empty": {"list": []}},
        {"coverageDelta": 1, "updatedAt": _instant(rng)},
        {"coverageDelta": -0.25, "reviews": {"totalCount": 2, "approvedCount": 1}},
        {
            "checks": [
                {"steps": [{"seconds": 1}, {"seconds": 1.5}, None]},
                {"steps": []},
            ]
        },
    ]
    trailing_lines = ["", "", "", "", "", '{"id":"cut', "[1]", '{"id":"a"} {"id":"b"}']
    trailing_lines += map(build_line, MALFORMED_FIELDS)
    rng.shuffle(trailing_lines)
    files = [
        [*map(build_line, rng.choices(overrides, k=6)), line] for line in trailing_lines
    ]
    return [
        (file_id, line_no, text)
        for file_id, lines in enumerate(files, 10)
        for line_no, text in enumerate(lines + lines[:1], 1)
    ]
