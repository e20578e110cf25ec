"""Tests for exact grouped and rolling quantiles against a brute-force Python reference."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from shipmeter.operators import quantiles
from shipmeter.operators.quantiles import Stats, group_stats, with_group_stats
from shipmeter.operators.trailing import rolling_stats
from tests.builders import make_df, sort_rows, collect_rows

QUANTILES = {"least": 0, "lower": 0.25, "median": 0.5, "high": 0.9, "most": 1}
FIRST_DAY = date(2024, 2, 20)

values = st.none() | st.integers(-5, 5) | st.integers(-(2**50), 2**50)


def compute_expected_stats(numbers, probabilities):
    non_null = [number for number in numbers if number is not None]
    expected = (
        pytest.approx(np.quantile(non_null, q)) if non_null else None
        for q in probabilities
    )
    return len(numbers), *expected


@pytest.mark.parametrize(
    "small_key_rows", [1000, 3, 0], ids=["small", "mixed", "large"]
)
@given(
    st.lists(
        st.tuples(st.sampled_from(["a", "b", None]), values), min_size=20, max_size=80
    )
)
@example([])
@example(
    [("only nulls", None), ("one", 7), (None, 1), (None, 2), (None, 3), (None, 10)]
)
@example([("copies", 5)] * 500 + [("copies", 6)] * 500)
def test_group_stats_match_brute_force(spark, small_key_rows, rows):
    groups = defaultdict(list)
    for key, value in rows:
        groups[key].append(value)
    df = make_df(spark, rows, "k string, v long")
    result = group_stats(df, ["k"], "v", Stats("n", QUANTILES), small_key_rows)
    expected = [
        (key, *compute_expected_stats(numbers, QUANTILES.values()))
        for key, numbers in groups.items()
    ]
    assert collect_rows(result) == sort_rows(expected)


def test_with_group_stats_adds_stats_to_every_row(spark):
    df = make_df(spark, [(None, 1), (None, 2), ("a", None)], "k string, v long")
    result = with_group_stats(df, ["k"], "v", Stats("n", {"median": 0.5}))
    assert collect_rows(result) == [
        (None, 1, 2, 1.5),
        (None, 2, 2, 1.5),
        ("a", None, 1, None),
    ]


def test_rejects_quantile_probability_out_of_range():
    with pytest.raises(ValueError, match="between 0 and 1"):
        Stats("n", {"p95": 95})


def make_trailing_window_facts():
    """Build rows for a hot key, a null key, a key with only null values, and a sparse key."""
    rng = random.Random(3)
    numbers = [rng.choice([None, 4, rng.randint(-99, 10**7)]) for _ in range(400)]
    rows = [("busy", rng.randrange(40), number) for number in numbers]
    rows += [(None, rng.randrange(30), rng.randrange(9)) for _ in range(40)]
    rows += [("blank", 3, None), ("rare", 0, 1), ("rare", 11, 2), ("rare", 38, 3)]
    return [
        (key, FIRST_DAY + timedelta(day), value, rng.randrange(5))
        for key, day, value in rows
    ]


def brute_force_trailing_stats(rows, key_fn, end_date):
    for key in {key_fn(row) for row in rows}:
        for offset in range((end_date - FIRST_DAY).days + 1):
            window_end = FIRST_DAY + timedelta(offset)
            window_rows = [
                r
                for r in rows
                if key_fn(r) == key and 0 <= (window_end - r[1]).days <= 10
            ]
            recent_values = [
                row[2] for row in window_rows if (window_end - row[1]).days <= 2
            ]
            if recent_values:
                stats = compute_expected_stats(
                    [row[2] for row in window_rows], QUANTILES.values()
                )
                yield window_end, *key, *stats, sum(
                    row[3] for row in window_rows
                ), *compute_expected_stats(recent_values, [0.5])


@pytest.mark.parametrize(
    ("keys", "small_key_rows", "end"),
    [
        (["k"], 1000, None),
        (["k"], 100, None),
        (["k"], 0, None),
        (["k"], 100, FIRST_DAY + timedelta(12)),
        (["k"], 100, FIRST_DAY + timedelta(90)),
        ([], 1000, None),
    ],
    ids=["all small", "one large", "all large", "early end", "late end", "no keys"],
)
def test_rolling_stats_match_brute_force(spark, keys, small_key_rows, end):
    rows = make_trailing_window_facts()
    windows = {
        10: Stats("n", QUANTILES, ["extra"]),
        2: Stats("recent", {"recent_median": 0.5}),
    }
    df = make_df(spark, rows, "k string, day date, v long, extra long")
    result = rolling_stats(df, keys, "v", windows, end, small_key_rows)
    end_date = end or max(row[1] for row in rows)
    assert collect_rows(result) == sort_rows(
        brute_force_trailing_stats(rows, lambda row: row[: len(keys)], end_date)
    )


@pytest.fixture
def largest_sort(monkeypatch):
    """Return a callable that reports the row count of the largest single-task sort."""
    read_targets = quantiles.read_targets
    bucket_sizes = []

    def record_bucket_sizes(candidates, keys, stats):
        bucket_sizes.extend(
            collect_rows(candidates.groupBy(*keys, quantiles.BUCKET).count(), "count")
        )
        return read_targets(candidates, keys, stats)

    monkeypatch.setattr(quantiles, "read_targets", record_bucket_sizes)
    return lambda: max(bucket_sizes)[0]


def make_skewed_ratios(count):
    """Generate ratios: about a third are 1, a few null or uniform, the rest within 1e-10 of 0.3."""
    rng = random.Random(5)
    samplers = [lambda: 1.0] * 7 + [lambda: 0.3 + rng.random() * 1e-10] * 11
    return [rng.choice([*samplers, rng.random, lambda: None])() for _ in range(count)]


def compute_exact_stats(ratios):
    non_null = [ratio for ratio in ratios if ratio is not None]
    expected = np.quantile(non_null, list(QUANTILES.values()))
    return len(ratios), *(pytest.approx(ratio, rel=0, abs=1e-15) for ratio in expected)


def test_skewed_buckets_are_split_to_limit_sort_size(spark, largest_sort):
    days = [FIRST_DAY + timedelta(i % 6) for i in range(120_000)]
    rows = list(zip(days, make_skewed_ratios(len(days))))
    df = make_df(spark, rows, "day date, share double")
    result = rolling_stats(
        df, [], "share", {3: Stats("n", QUANTILES)}, small_key_rows=50
    )
    assert collect_rows(result) == [
        (
            window_end,
            *compute_exact_stats(
                [ratio for day, ratio in rows if 0 <= (window_end - day).days <= 3]
            ),
        )
        for window_end in sorted(set(days))
    ]
    assert largest_sort() <= 50


@pytest.mark.usefixtures("no_broadcasts")
def test_bucket_boundaries_are_computed_per_large_group(spark, largest_sort):
    ratios = make_skewed_ratios(40_000)
    groups = {
        None: ratios,
        "negative": [ratio and -ratio for ratio in ratios],
        "few": [0.5, 0.25],
    }
    rows = [(key, ratio) for key in groups for ratio in groups[key]] + [
        ("void", None)
    ] * 99
    df = make_df(spark, rows, "k string, v double")
    result = group_stats(df, ["k"], "v", Stats("n", QUANTILES), small_key_rows=20)
    expected = [
        (key, *compute_exact_stats(groups[key])) for key in (None, "few", "negative")
    ]
    assert collect_rows(result) == [*expected, ("void", 99, *[None] * len(QUANTILES))]
    assert largest_sort() <= 20
