"""Tests for joins, as-of joins, spans, ranking and deduplication against brute-force results."""

from __future__ import annotations

import json
import random
from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shipmeter.operators import joins, spans, versions
from shipmeter.operators.asof import with_next_event, with_previous_timestamp
from shipmeter.operators.intervals import merge_intervals
from shipmeter.operators.nested import truncate_nested_array
from shipmeter.operators.ranking import with_rank
from shipmeter.operators.sketches import NUM_SPLITS, KeyBloomFilter, heavy_hitters
from shipmeter.periods import to_instant
from tests.builders import make_df, sort_rows, collect_rows


@pytest.fixture
def skewed(spark):
    """Return facts with a third of the rows on one key, and a lookup with duplicate and null keys."""
    key = F.when(F.col("id") % 3 == 0, 0).when(F.col("id") % 50 > 0, F.col("id") % 700)
    facts = spark.range(6000, numPartitions=12).select(key.alias("k"))
    lookup_rows = [(k, "first") for k in (None, *range(500))] + [(0, "second")]
    return facts, make_df(spark, lookup_rows, "k long, name string")


@pytest.mark.usefixtures("no_broadcasts")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(skewed, how):
    facts, lookup = skewed
    expected = collect_rows(facts.join(lookup, "k", how))
    assert collect_rows(joins.lookup_join(facts, lookup, ["k"], how)) == expected


@pytest.mark.usefixtures("no_broadcasts")
def test_hot_key_is_spread_across_partitions(skewed, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    configure("spark.sql.shuffle.partitions", "32")
    joined_df = joins.lookup_join(*skewed, ["k"], "left_semi")
    sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(F.spark_partition_id()).count())
    ]
    assert max(sizes) < sum(sizes) / 5


def test_heavy_hitters_finds_keys_that_need_multiple_splits(spark):
    key = (
        F.when(F.col("id") % 3 == 0, -1)
        .when(F.col("id") % 10 == 1, -2)
        .otherwise(F.col("id"))
    )
    df = spark.range(300_000, numPartitions=20).select(key.alias("k"))
    assert collect_rows(heavy_hitters(df, ["k"], 32), NUM_SPLITS) == [(3,), (11,)]
    assert heavy_hitters(df.filter("k >= 0"), ["k"], 32).isEmpty()
    assert heavy_hitters(df.filter("k < -2"), ["k"], 32).isEmpty()


@pytest.mark.parametrize(("max_words", "most"), [(1 << 20, 6000), (50, 100_000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, max_words, most
):
    bloom_filter = KeyBloomFilter(spark.range(5000), ["id"], max_words)
    df = spark.range(100_000)
    filtered_df = bloom_filter.screen(df)
    assert filtered_df.filter("id < 5000").count() == 5000
    assert 100_000 - bloom_filter.rejects(df).count() == filtered_df.count() <= most


@pytest.mark.usefixtures("no_broadcasts")
def test_sparse_lookup_detects_hot_keys_once_and_shuffles_few_unmatched_rows(
    skewed, monkeypatch
):
    facts, lookup = skewed
    facts = facts.union(facts.sparkSession.range(1000, 50_000))
    heavy_hitters_calls = []
    unmatched_counts = []
    salted_join = joins.salted_join

    def spy_heavy_hitters(*args):
        heavy_hitters_calls.append(args)
        return heavy_hitters(*args)

    def spy_salted_join(filtered_df, *args, **kwargs):
        unmatched_counts.append(filtered_df.filter("k >= 1000").count())
        return salted_join(filtered_df, *args, **kwargs)

    monkeypatch.setattr(joins, "heavy_hitters", spy_heavy_hitters)
    monkeypatch.setattr(joins, "salted_join", spy_salted_join)
    sparse_lookup = joins.SparseLookup(lookup, ["k"], facts)
    for df in (facts, facts.filter("k % 2 = 0")):
        assert collect_rows(sparse_lookup.join(df)) == collect_rows(
            df.join(lookup, "k")
        )
    assert len(heavy_hitters_calls) == 1 and max(unmatched_counts) < 500


@pytest.mark.usefixtures("no_broadcasts")
def test_join_keys_of_different_types_match(skewed):
    facts = skewed[0].select(F.col("k").cast("int"))
    lookup = skewed[1]
    joined_df = joins.SparseLookup(lookup, ["k"]).join(facts)
    assert collect_rows(joined_df) == collect_rows(facts.join(lookup, "k"))


@pytest.mark.parametrize(
    ("limit", "fits"), [("1MB", True), ("1k", False), ("-1", False)]
)
def test_lookup_is_broadcast_only_if_measured_size_fits_threshold(
    skewed, configure, limit, fits
):
    configure("spark.sql.autoBroadcastJoinThreshold", limit)
    assert joins.fits_broadcast(skewed[1]) is fits


def generate_timeline(seed, count):
    """Generate keyed events around midnight, with many tied timestamps and multi-day gaps."""
    rng = random.Random(seed)
    return [
        (
            rng.choice("aab"),
            to_instant("2024-03-09")
            + timedelta(rng.choice([0, 1, 5, 9]), 0, rng.randint(-3, 3)),
            rng.randrange(9),
        )
        for _ in range(count)
    ]


@pytest.fixture(params=["true", "false"], ids=["one piece", "many pieces"])
def pieces(request, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", request.param)
    configure("spark.sql.shuffle.partitions", "20")


@pytest.mark.usefixtures("pieces")
@pytest.mark.parametrize("strictly_later", [False, True])
def test_next_event_matches_brute_force(spark, strictly_later):
    rows = [*generate_timeline(1, 90), ("c", to_instant("2024-01-01"), 0)]
    events = generate_timeline(2, 14)
    schema = "k string, at timestamp, n long"
    result = with_next_event(
        make_df(spark, rows, schema),
        make_df(spark, events, schema),
        ["k"],
        "at",
        "e",
        strictly_later,
    )

    def find_next_event(key, ts):
        candidates = (e[1:] for e in events if e[0] == key and e[1] >= ts)
        return min(
            (e for e in candidates if e[0] > ts or not strictly_later),
            default=(None, None),
        )

    expected = [(*row, *find_next_event(*row[:2])) for row in rows]
    assert collect_rows(
        result.select("k", "at", "n", "e.*").toDF(*"abcde")
    ) == sort_rows(expected)


@pytest.mark.usefixtures("pieces")
def test_previous_timestamp_matches_brute_force(spark):
    events = {row[:2] for row in generate_timeline(3, 40)}
    df = make_df(spark, events, "k string, at timestamp")
    expected = [
        (key, ts, max((t for k, t in events if k == key and t < ts), default=None))
        for key, ts in events
    ]
    assert collect_rows(
        with_previous_timestamp(df, ["k"], "at", "before")
    ) == sort_rows(expected)


def test_distinct_spans_count_each_item_once_per_window(spark):
    rng = random.Random(4)
    start_date = date(2024, 1, 1)
    items = ["x", "y", None]
    events = [
        (rng.choice(items), start_date + timedelta(rng.randrange(40)))
        for _ in range(25)
    ]
    end_date = start_date + timedelta(35)
    facts = make_df(spark, events, "item string, day date").withColumn(
        "k", F.lit("team")
    )
    spans_df = spans.distinct_window_spans(facts, ["k"], "item", 3, end_date)
    result = spans.daily_totals(
        spans_df.withColumn("items", F.lit(1)), ["k"], ["items"]
    )
    in_window = {
        (item, day + timedelta(offset))
        for item, day in events
        if item
        for offset in range(4)
    }
    expected = Counter(day for _, day in in_window if day <= end_date)
    assert collect_rows(result, "date", "items") == sorted(expected.items())


def test_ties_share_a_rank_and_nulls_are_unranked(spark):
    df = make_df(
        spark, [("m", v) for v in (None, 1, 1, 5)] + [("n", 9)], "k string, v long"
    )
    assert [row[2] for row in collect_rows(with_rank(df, ["k"], "v", "rank"))] == [
        None,
        1,
        1,
        3,
        1,
    ]


def test_deduplication_keeps_latest_row_intact_regardless_of_input_order(spark):
    rows = [("a", 2, "x", 9), ("a", 2, "y", None), ("a", 1, "z", 5), ("a", 2, "x", 9)]
    for ordered_rows in (rows, rows[::-1]):
        df = make_df(spark, ordered_rows, "k string, at long, text string, n long")
        assert collect_rows(versions.latest_per_key(df, ["k"], ["at"])) == [
            ("a", 2, "y", None)
        ]
        assert collect_rows(versions.deduplicate(df, ["k"], ["at"])) == [
            ("a", 2, "y", None, 4, 3)
        ]
        assert collect_rows(versions.collapse_groups(df, ["k"])) == [("a", 2, "z", 9)]


def test_union_all_keeps_duplicates_and_fills_missing_columns(spark):
    narrow_df = make_df(spark, [(1,)], "a long")
    wide_df = make_df(spark, [("x", 1)], "b string, a long")
    assert collect_rows(versions.union_all(narrow_df, narrow_df, wide_df)) == [
        (1, None),
        (1, None),
        (1, "x"),
    ]


def test_truncate_nested_array_preserves_other_fields(spark):
    nodes = [
        {"id": "a", "labels": {"nodes": [None, 2, 3]}},
        {"id": "b", "labels": None},
        None,
    ]
    json_df = make_df(spark, enumerate(map(json.dumps, nodes)), "n int, node string")
    truncated_df = truncate_nested_array(json_df, "node.labels.nodes", 2)
    assert [json.loads(row[1]) for row in collect_rows(truncated_df)] == [
        {"id": "a", "labels": {"nodes": [None, 2]}},
        *nodes[1:],
    ]


@given(
    st.lists(
        st.tuples(st.integers(0, 1), st.integers(0, 90), st.integers(1, 14)),
        min_size=12,
    )
)
def test_merged_intervals_preserve_coverage_without_overlap_or_adjacency(
    spark, intervals
):
    step = 600 * 1_000_000
    rows = [
        (key, start * step, (start + length) * step) for key, start, length in intervals
    ]
    merged = collect_rows(
        merge_intervals(make_df(spark, rows, "key int, start long, end long"), ["key"])
    )
    covered = {(key, ts) for key, start, end in rows for ts in range(start, end, step)}
    starts = sorted(
        point for point in covered if (point[0], point[1] - step) not in covered
    )
    ends = sorted(
        (key, ts + step) for key, ts in covered if (key, ts + step) not in covered
    )
    assert merged == [(*start, end) for start, (_, end) in zip(starts, ends)]
