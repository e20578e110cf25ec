import re
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm.arrays import intersect_indices
from shipmeter.llm.source_divergence import (
    ShareSmoothing,
    count_terms,
    find_overrepresented_terms,
    compute_source_distances,
)
from tests.builders import make_df, collect_rows
from tests.llm import texts

SCHEMA = "lang string, source string, text string"
PAIR_COLUMNS = ("other", "distance", "shared", "only_source", "only_other", "absent")


def brute_force(rows, min_documents, limit):
    """Compute ranked source pairs and overrepresented terms using dense vectors."""
    counts = defaultdict(Counter)
    doc_freqs = defaultdict(Counter)
    for lang, source, text in ([value or "" for value in row] for row in rows):
        terms = re.findall(
            r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text.encode().lower().decode()
        )
        counts[lang, source].update(terms)
        counts[lang, None].update(terms)
        doc_freqs[lang].update(set(terms))

    def compute_shares(lang, source):
        vocabulary = [
            term for term, count in doc_freqs[lang].items() if count >= min_documents
        ]
        total = sum(counts[lang, source][term] + 5 for term in vocabulary)
        return {
            term: 1 + 10**9 * (counts[lang, source][term] + 5) // total
            for term in vocabulary
        }

    def rank_items(group, items):
        ordered = sorted(items, key=lambda item: (-item[1], item[0].encode()))
        return [(*group, rank, *item) for rank, item in enumerate(ordered, 1)]

    pairs, overrepresented = [], []
    groups = [group for group in counts if group[1] is not None]
    for group in groups:
        shares, baseline, distances = (
            compute_shares(*group),
            compute_shares(group[0], None),
            [],
        )
        for other in groups:
            if other[0] == group[0] and other != group:
                distance = sum(
                    abs(shares[term] - share)
                    for term, share in compute_shares(*other).items()
                )
                presence = Counter(
                    (term in counts[group], term in counts[other]) for term in shares
                )
                overlap = (
                    presence[in_source, in_other]
                    for in_source in (True, False)
                    for in_other in (True, False)
                )
                distances.append((other[1], distance, *overlap))
        pairs += rank_items(group, distances)
        excess = [
            (term, shares[term] - baseline[term])
            for term in shares
            if term in counts[group]
        ]
        overrepresented += rank_items(group, [item for item in excess if item[1] > 0])[
            :limit
        ]
    return sorted(pairs), sorted(overrepresented)


def make_corpus():
    """Build a corpus that is skewed toward one source.

    Includes identical sources that tie, groups and a language with no terms, and one long text.
    """
    rng = Random(4)
    words = [
        a + b + c for a in "abÉé" for b in "cDz\U0001f600" for c in ["", "x", "￮", "語"]
    ]

    def generate_text(count):
        sampled = rng.choices(
            words, [1 / rank for rank in range(1, len(words) + 1)], k=count
        )
        return "".join(
            word + rng.choice([" ", "_", "7", ".\n", "@", "{"]) for word in sampled
        )

    sources = ["hot"] * 8 + ["a", "B", "é", "\U0001f600", "￮", "", None]
    langs = "en", "de", None
    rows = [
        (rng.choice(langs), rng.choice(sources), generate_text(9)) for _ in range(300)
    ]
    rows += [("en", source, rows[0][2]) for source in ("twin 1", "twin 2")] * 3
    rows += [
        ("en", "silent", None),
        ("en", "digits", "12 34"),
        ("en", "long", generate_text(300_000)),
    ]
    return rows + [("xx", "a", "rare"), ("xx", "b", ""), ("solo", "a", "a a a")]


@given(st.sets(st.integers(0, 400)), st.sets(st.integers(0, 400)), st.integers(1, 50))
@settings(max_examples=200)
def test_galloping_intersection_matches_numpy(left, right, stride):
    right = right.union(range(0, 400, stride))
    left, right = (np.array(sorted(values), np.int64) for values in (left, right))
    _, *expected = np.intersect1d(left, right, return_indices=True)
    assert [list(indices) for indices in intersect_indices(left, right)] == list(
        map(list, expected)
    )


@pytest.mark.parametrize(
    ("layout", "threshold"),
    [
        ({}, "10m"),
        ({"block_terms": 3, "band_size": 1}, "10m"),
        ({"band_size": 3}, "-1"),
    ],
    ids=["usual", "a task per pair and few terms", "without broadcasts"],
)
def test_distances_and_terms_match_brute_force(spark, configure, layout, threshold):
    configure("spark.sql.autoBroadcastJoinThreshold", threshold)
    rows = make_corpus()
    df = texts.with_clashing_columns(
        make_df(spark, rows, SCHEMA), "term", "count", "rank"
    )
    terms = count_terms(df.repartition(3), min_documents=4)
    expected_pairs, expected_terms = brute_force(rows, 4, 6)
    key_cols = "lang", "source", "rank"
    assert (
        collect_rows(
            compute_source_distances(terms, **layout), *key_cols, *PAIR_COLUMNS
        )
        == expected_pairs
    )
    assert (
        collect_rows(find_overrepresented_terms(terms, 6), *key_cols, "term", "excess")
        == expected_terms
    )


@pytest.mark.parametrize("band_size", [3, 8])
def test_same_band_distances_are_summed_across_all_blocks(spark, configure, band_size):
    # With multiple partitions, sources can reach a task in a different order for each block.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = make_corpus()
    terms = count_terms(make_df(spark, rows, SCHEMA), min_documents=4)
    distances_df = compute_source_distances(terms, block_terms=7, band_size=band_size)
    expected_pairs, _ = brute_force(rows, 4, 6)
    assert (
        collect_rows(distances_df, "lang", "source", "rank", *PAIR_COLUMNS)
        == expected_pairs
    )


def test_smoothed_shares_are_exact_for_large_counts(spark):
    row = 3 * 10**13 - 6, 9 * 10**13 - 50, 10
    df = make_df(spark, [row], "count long, tokens long, vocabulary long")
    assert df.select(ShareSmoothing().column("count", "tokens")).first()[
        0
    ] == ShareSmoothing().of(*row)
    assert ShareSmoothing().of(*row) == 333_333_334


def test_handles_empty_table(spark):
    terms = count_terms(make_df(spark, [], SCHEMA))
    assert (
        compute_source_distances(terms).isEmpty()
        and find_overrepresented_terms(terms).isEmpty()
    )
