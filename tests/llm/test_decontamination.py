import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm import decontamination
from shipmeter.llm.arrays import concat_ranges
from shipmeter.llm.decontamination import find_benchmark_passages
from shipmeter.llm.fm_index import FMIndex
from tests.llm import texts


def make_benchmark_df(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def brute_force(documents, items):
    def tokenize(text):
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    ngram_index = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 9, bool(words))):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(
                str(item_id)
            )
    results = {}
    for doc_id, text in documents:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for n in {len(ngram) for ngram in ngram_index}:
            for start in range(len(words) - n + 1):
                if item_ids := ngram_index.get(tuple(words[start : start + n])):
                    hit_positions.update(range(start, start + n))
                    matched_ids |= item_ids
        results[doc_id] = len(words), len(hit_positions), sorted(matched_ids)
    return results


@pytest.mark.parametrize(
    "bounds", [{}, {"shard_bytes": 2000, "max_benchmark_bytes": 900}]
)
def test_matches_brute_force_regardless_of_size_limits(spark, bounds):
    documents = texts.make_corpus_with_duplicates()
    leaked = [text.replace(" ", ", ").replace("w", "W") for _, text in documents[8:11]]
    items = list(
        enumerate([*leaked, leaked[0], "tock, tick", "ONE", "la " * 12, None, "?!"], 7)
    )
    result = find_benchmark_passages(
        texts.table(spark, documents), make_benchmark_df(spark, items), **bounds
    )
    assert texts.collect_by_id(result, "n_words", "n_hit", "item_ids") == brute_force(
        documents, items
    )


def test_partitioned_benchmark_indexes_each_document_once(
    spark, monkeypatch, no_broadcasts
):
    n_indexed = spark.sparkContext.accumulator(0)
    map_blocks = decontamination.map_blocks

    def map_blocks_spy(df, index_fn, *args):
        return map_blocks(
            df, lambda shard: n_indexed.add(len(shard)) or index_fn(shard), *args
        )

    monkeypatch.setattr(decontamination, "map_blocks", map_blocks_spy)
    items = [(i, texts.generate_text(Random(i), 12)) for i in range(12)]
    contaminated = [f"{items[i][1]} and {items[i + 1][1]}" for i in range(10)]
    documents = list(
        enumerate([*contaminated, *[contaminated[0]] * 20, "clean", "", None])
    )
    result = find_benchmark_passages(
        texts.table(spark, documents),
        make_benchmark_df(spark, items),
        max_benchmark_bytes=250,
    )
    assert texts.collect_by_id(result, "n_words", "n_hit", "item_ids") == brute_force(
        documents, items
    )
    assert n_indexed.value == len(documents)


@pytest.mark.parametrize("bounds", [{}, {"max_benchmark_bytes": 40}])
def test_matched_spans_are_removed_and_never_cross_documents(spark, bounds):
    words = texts.generate_text(Random(0), 12).split()
    leaked = f"Q: {' '.join(words)}? A."
    rows = [
        (1, " ".join(words[:6])),
        (2, " ".join(words[6:])),
        (None, leaked),
        (None, leaked),
    ]
    input_df = texts.with_clashing_columns(
        texts.table(spark, rows).coalesce(1), "hit_spans"
    )
    benchmark_df = make_benchmark_df(spark, [(None, " ".join(words))])
    result = find_benchmark_passages(input_df, benchmark_df, **bounds)
    assert texts.collect_row_counts(result, "doc_id", "kept_text") == Counter(
        [*rows[:2], *[(None, "Q: ? A.")] * 2]
    )
    assert result.filter("n_hit > 0").select("hit_spans", "item_ids").first() == (
        [(1, 13)],
        [""],
    )
    texts.assert_carries_columns(result)


def test_empty_tables(spark):
    def search(documents):
        return find_benchmark_passages(documents, make_benchmark_df(spark, []))

    assert texts.collect_by_id(
        search(texts.table(spark, [(1, "a b"), (2, None)])), "n_hit"
    ) == {1: (0,), 2: (0,)}
    texts.assert_handles_empty_table(spark, search, "n_hit")


@settings(max_examples=200)
@given(
    st.lists(st.integers(1, 4), max_size=150),
    st.lists(st.integers(1, 9), min_size=1, max_size=3),
)
def test_fm_index_matches_linear_scan(symbols, pattern):
    index = FMIndex(np.array(symbols, np.int32), sampling=5)
    _, ranks, counts = index.search(np.array([pattern]))
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(concat_ranges(ranks, counts))) == expected
