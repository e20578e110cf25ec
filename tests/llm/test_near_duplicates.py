from collections import Counter
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from shipmeter.llm import family_links, near_duplicates
from shipmeter.llm.families import (
    compute_core_similarity,
    compute_core_shingles,
    diff_against_core,
)
from shipmeter.llm.minhash import LSHBanding, jaccard_matrix, hash_shingles
from shipmeter.llm.near_duplicates import drop_near_duplicates, similarity_classes
from tests.llm import texts


def brute_force(documents):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}

    shingles = {doc_id: extract_shingles(text) for doc_id, text in documents}
    links = {
        a: {
            b
            for b in shingles
            if 5 * len(set_a & shingles[b]) >= 4 * len(set_a | shingles[b])
        }
        for a, set_a in shingles.items()
    }
    class_ids = {doc_id: doc_id for doc_id in shingles}
    for _ in shingles:
        class_ids = {a: min(class_ids[b] for b in links[a]) for a in shingles}
    return {doc_id: (class_ids[doc_id], len(links[doc_id]) - 1) for doc_id in shingles}


def apply_random_edits(rng, text, n_edits):
    words = text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = texts.generate_text(rng, 1)
    return " ".join(words)


@pytest.fixture(scope="module")
def documents():
    rng = Random(1)
    original = texts.generate_text(rng, 120)
    long_text = texts.generate_text(rng, 9000)
    group = [apply_random_edits(rng, original, rng.randrange(4)) for _ in range(70)]
    chain = [texts.generate_text(rng, 100)]
    for _ in range(12):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    at_threshold = ["a b c d e f g h", "a b c d e f g h i"]
    edge_cases = [None, "", " ", "Two words", "two  WORDS", "two words more"]
    unrelated = [texts.generate_text(rng, 50) for _ in range(30)]
    return list(
        enumerate(
            [
                *group,
                *chain,
                *at_threshold,
                *edge_cases,
                *unrelated,
                long_text,
                long_text + " end",
            ]
        )
    )


def test_links_and_classes_match_brute_force_when_groups_span_many_cells(
    spark, documents
):
    result = similarity_classes(texts.table(spark, documents), cell_size=8)
    assert texts.collect_by_id(result, "class_id", "n_links") == brute_force(documents)


def test_merging_large_groups_first_preserves_classes(spark, documents):
    deduped_df = drop_near_duplicates(texts.table(spark, documents), cell_size=8)
    assert set(texts.collect_by_id(deduped_df)) == {
        class_id for class_id, _ in brute_force(documents).values()
    }


def test_pairwise_similarity_is_at_least_min_of_lower_bounds():
    rng = Random(4)
    original = texts.generate_text(rng, 150)
    group = pa.array(
        [*(apply_random_edits(rng, original, i % 6) for i in range(200)), "", None]
    )
    indices = np.arange(len(group))
    core = compute_core_shingles(group, 5)
    _, lower_bounds = compute_core_similarity(
        len(core), *diff_against_core(group, 5, core)
    )
    similarity = jaccard_matrix(*hash_shingles(group, 5), indices, indices)
    assert (similarity >= np.minimum.outer(lower_bounds, lower_bounds)).all()
    assert 0 < (lower_bounds >= 0.8).sum() < 200


def test_families_sharing_lsh_buckets_count_each_link_once(spark, no_broadcasts):
    rng = Random(5)
    original = texts.generate_text(rng, 150)
    variants = original, apply_random_edits(rng, original, 3)
    group = [
        apply_random_edits(rng, text, i % 3) for text in variants for i in range(75)
    ]
    documents = list(enumerate([*group, *group[:20]]))
    result = similarity_classes(texts.table(spark, documents), cell_size=8)
    assert texts.collect_by_id(result, "class_id", "n_links") == brute_force(documents)


def count_rows_sent(monkeypatch, module):
    row_counts, map_groups = [], module.map_groups

    def map_groups_spy(df, *args):
        row_counts.append(df.count())
        return map_groups(df, *args)

    monkeypatch.setattr(module, "map_groups", map_groups_spy)
    return row_counts


@pytest.fixture
def sent_to_tiles(monkeypatch):
    """Record the number of texts shuffled in each comparison pass."""
    return count_rows_sent(monkeypatch, near_duplicates)


def test_low_similarity_group_has_exact_link_counts_with_bounded_shuffle(
    spark, sent_to_tiles
):
    rng = Random(7)
    original = texts.generate_text(rng, 120)
    group = [apply_random_edits(rng, original, 2 + i % 2) for i in range(360)]
    variants = [apply_random_edits(rng, text, 1) for text in group[:40]]
    documents = list(enumerate([*group, *variants, *group[:10]]))
    result = similarity_classes(texts.table(spark, documents), cell_size=8)
    assert texts.collect_by_id(result, "class_id", "n_links") == brute_force(documents)
    assert sum(sent_to_tiles) <= len(documents)


def test_templated_documents_are_compared_by_distinct_pattern(spark, monkeypatch):
    shuffled_pattern_counts = count_rows_sent(monkeypatch, family_links)
    template = texts.generate_text(Random(8), 104)
    lengths = (5, 20, 21)
    documents = [
        (i, " ".join([template, *(f"own{i}x{j}" for j in range(lengths[i % 3]))]))
        for i in range(900)
    ]
    result = similarity_classes(texts.table(spark, documents), cell_size=16)
    expected = {i: [(0, 599), (0, 300), (i, 0)][i % 3] for i in range(900)}
    assert texts.collect_by_id(result, "class_id", "n_links") == expected
    # The high-similarity pattern is shuffled to one tile, and each low-similarity pattern to two.
    assert shuffled_pattern_counts == [5]


@pytest.mark.parametrize("n_others", [0, 1, 150])
def test_overlaps_of_common_and_rare_values_match_brute_force(n_others):
    rng = Random(9)
    sets = [
        {*rng.sample(range(8), i % 4), *rng.sample(range(-300, 0), i % 7)}
        for i in range(200)
    ]
    batches = np.split(np.arange(90), [0, 1, 40])
    right_indices = np.arange(200 - n_others, 200)
    actual = family_links.overlaps(
        pa.array(map(list, sets), pa.list_(pa.int64())), batches, right_indices
    )
    expected = [
        [len(left_set & sets[j]) for j in right_indices] for left_set in sets[:90]
    ]
    assert np.concatenate(list(actual)).tolist() == expected


@pytest.fixture
def huge_group(spark):
    rng = Random(6)
    original = texts.generate_text(rng, 120)
    return texts.table(
        spark, [(i, apply_random_edits(rng, original, 1)) for i in range(1000)]
    )


def test_link_counting_scales_linearly_for_large_group(huge_group, sent_to_tiles):
    result = similarity_classes(huge_group, cell_size=16)
    assert texts.collect_row_counts(result, "class_id", "n_links") == {(0, 999): 1000}
    assert sum(sent_to_tiles) <= 2 * 1000


def test_deduplication_scales_linearly_for_large_group(huge_group, sent_to_tiles):
    assert set(texts.collect_by_id(drop_near_duplicates(huge_group, cell_size=16))) == {
        0
    }
    assert sum(sent_to_tiles) <= 4 * 1000


def test_handles_null_and_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (1, "c d"),
        (None, "a b"),
        (None, "e f"),
        (2, "C D"),
    ]
    result = similarity_classes(texts.table(spark, rows))
    assert texts.collect_row_counts(
        result, "doc_id", "class_id", "n_copies", "n_links"
    ) == Counter(
        {
            (1, 1, 3, 2): 2,
            (None, 1, 3, 2): 1,
            (1, 1, 1, 1): 1,
            (2, 1, 1, 1): 1,
            (None, None, 1, 0): 1,
        }
    )


def test_keeps_one_row_per_class_and_preserves_columns(spark):
    text = texts.generate_text(Random(2), 100)
    rows = [
        (5, text),
        (3, text + " more"),
        (3, text + " more"),
        (7, None),
        (8, ""),
        (9, "other"),
    ]
    deduped_df = drop_near_duplicates(
        texts.with_clashing_columns(texts.table(spark, rows))
    )
    assert texts.collect_by_id(deduped_df, "text") == {
        3: (text + " more",),
        7: (None,),
        9: ("other",),
    }
    texts.assert_carries_columns(deduped_df)


def test_empty_table(spark):
    texts.assert_handles_empty_table(spark, similarity_classes, "class_id")


def test_chooses_most_selective_banding_that_meets_target_recall():
    banding = LSHBanding.for_recall(0.8, 0.99999, 256)
    assert banding == LSHBanding(bands=38, rows=6)
    assert (
        LSHBanding(37, 6).recall_at(0.8)
        < 0.99999
        > LSHBanding(256 // 7, 7).recall_at(0.8)
    )
    with pytest.raises(ValueError, match="cannot reach"):
        LSHBanding.for_recall(0.1, 0.999, 8)


def test_band_collision_rate_matches_theoretical_recall():
    rng = Random(3)
    banding = LSHBanding(bands=4, rows=6)
    originals = [texts.generate_text(rng, 104).split() for _ in range(2000)]
    pairs = [" ".join(words[:n_words]) for words in originals for n_words in (104, 84)]
    hashes = banding.hashes(*hash_shingles(pa.array(pairs), 5))
    collision_rate = (hashes[::2] == hashes[1::2]).any(axis=1).mean()
    assert collision_rate == pytest.approx(banding.recall_at(0.8), abs=0.03)
