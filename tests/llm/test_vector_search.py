import math
from random import Random

import numpy as np
import pytest

from shipmeter.llm import vector_search
from shipmeter.llm.norm_scan import TopKResults, NormSortedShard
from shipmeter.llm.vector_search import quantise, top_inner_products
from tests.builders import make_df, sort_rows, collect_rows
from tests.llm import texts

SCHEMA = "vec_id long, vector array<long>"


def brute_force(vectors, queries, k, exclude_self=True):
    def filter_valid(rows):
        return [
            (key, tuple(row))
            for key, row in rows
            if row is not None and None not in row
        ]

    results = []
    for query_id, query in set(filter_valid(queries)):
        scores = [
            (vec_id, sum(a * b for a, b in zip(query, vector)))
            for vec_id, vector in filter_valid(vectors)
            if not (exclude_self and vec_id == query_id)
        ]
        scores.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        results += [(query_id, rank, *hit) for rank, hit in enumerate(scores[:k], 1)]
    return sort_rows(results)


def measure_scan_fraction(vectors, queries, k=5):
    """Search one shard, verify the top-k results, and return the fraction of pairs scored."""
    shard = NormSortedShard(np.arange(len(vectors)), vectors)
    bounds = np.iinfo(np.int64)
    top_k = TopKResults(
        np.full(len(queries), bounds.min), np.full(len(queries), bounds.max), k
    )
    shard.search(queries, top_k, None)
    scores = queries @ vectors.T
    expected_ids = np.argsort(-scores, axis=1, kind="stable")[:, :k]
    assert (top_k.ids == expected_ids).all()
    assert (top_k.scores == np.take_along_axis(scores, expected_ids, axis=1)).all()
    return shard.scored / scores.size


def spread_evenly(random):
    return random.integers(-99, 99, (6000, 24))


def of_uneven_lengths(random):
    return (
        random.normal(size=(6000, 24)) * random.lognormal(3, 1.5, (6000, 1))
    ).astype(np.int64)


def in_few_directions(random):
    return random.integers(-9, 9, (6000, 3)) @ random.integers(-99, 99, (3, 24))


def copies_of_three(random):
    return random.integers(-99, 99, (3, 24))[random.integers(0, 3, 6000)]


@pytest.mark.parametrize(
    "make", [spread_evenly, of_uneven_lengths, in_few_directions, copies_of_three]
)
def test_scan_is_exact_and_prunes_most_pairs(make):
    vectors = make(np.random.default_rng(5))
    assert measure_scan_fraction(vectors, vectors[::20]) < 0.06


def test_ranks_scores_correctly_beyond_float64_precision():
    random = np.random.default_rng(6)
    vectors = random.integers(-3, 4, (700, 6))
    vectors[:, 0] = 1 << 30
    measure_scan_fraction(vectors, vectors[:20])


def test_shard_supports_more_dimensions_than_vectors():
    random = np.random.default_rng(7)
    measure_scan_fraction(
        random.integers(-99, 99, (40, 30_000)), random.integers(-99, 99, (9, 30_000))
    )


def test_raises_when_score_overflows_int64():
    with pytest.raises(OverflowError):
        measure_scan_fraction(np.full((9, 2), 1 << 31), np.full((1, 2), 1 << 31))


def make_edge_case_vectors():
    """Build rows with ties, duplicates, zeros, varied norms and dimensions, and invalid vectors."""
    random = Random(8)
    vectors = [
        [random.randint(-2, 2) * random.choice([1, 1, 40]) for _ in range(5)]
        for _ in range(400)
    ]
    vectors += [vectors[0]] * 200 + [
        None,
        [],
        [0] * 5,
        [1, None],
        [7],
        [1] * 9,
        [-900] * 5,
    ]
    rows = list(zip(random.sample(range(-300, 900), len(vectors)), vectors))
    return [*rows, rows[3], (rows[4][0], [9, 9]), (None, vectors[1])]


@pytest.mark.parametrize(
    ("k", "skip_own", "block_values"),
    [(10, True, 1 << 22), (3, False, 150), (1000, True, 1 << 22)],
    ids=["usual", "many shards and blocks", "fewer vectors than places"],
)
def test_results_match_brute_force(spark, k, skip_own, block_values):
    rows = make_edge_case_vectors()
    query_rows = [*rows[:30], *rows[-12:], (5000, [1] * 30)]
    vectors_df, queries_df = (
        texts.with_clashing_columns(
            make_df(spark, data, SCHEMA), "length", "shard", "score"
        )
        for data in (rows, query_rows)
    )
    result = top_inner_products(vectors_df, queries_df, k, skip_own, block_values)
    assert collect_rows(result) == brute_force(rows, query_rows, k, skip_own)


def test_search_prunes_low_norm_shards(spark, monkeypatch):
    original_search = vector_search._search
    visited_shards = set()

    def search_spy(probes_df, *args):
        visited_shards.update(row.shard for row in probes_df.select("shard").collect())
        return original_search(probes_df, *args)

    monkeypatch.setattr(vector_search, "_search", search_spy)
    rows = [(i, [i, i % 7]) for i in range(2000)]
    result = top_inner_products(
        make_df(spark, rows, SCHEMA), make_df(spark, rows[50::100], SCHEMA)
    )
    assert collect_rows(result) == brute_force(rows, rows[50::100], 10)
    assert visited_shards == {0}


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    values = [0.5, -0.0001, 0.9999, None, math.nan, math.inf, -math.inf]
    df = make_df(spark, [(values,), (None,)], "embedding array<float>")
    expected = [512, -1, 1023, None, None, None, None]
    assert collect_rows(df.select(quantise("embedding"))) == [(None,), (expected,)]


def test_handles_empty_vector_or_query_table(spark):
    df = make_df(spark, [(1, [1])], SCHEMA)
    assert top_inner_products(df.limit(0), df).isEmpty()
    assert top_inner_products(df, df.limit(0)).isEmpty()
