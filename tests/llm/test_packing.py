import os
from collections import defaultdict
from functools import cache
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shipmeter.llm.bin_completion import best_fit_decreasing, lower_bound, pack
from shipmeter.llm.packing import assemble_sequences, pack_chunks
from shipmeter.llm.queries import TOKENIZER_FILE
from shipmeter.llm.tokens import TOKEN_TYPE, tokenize_into_chunks
from tests.llm import texts

EDGE_CASE_TEXTS = [
    "It's ΟΔΟΣ İstanbul's  e\N{COMBINING ACUTE ACCENT} \N{COMBINING ACUTE ACCENT}x 12.5%",
    "a<|endoftext|>b \N{NO-BREAK SPACE} \x01 c\x01 \x1c \x00 😀",
]


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def min_bin_count(sizes, capacity):
    @cache
    def solve(remaining):
        """Return the minimum (bin count, load of the last bin) for a subset of items."""
        options = []
        for item in remaining:
            bins, load = solve(remaining - {item})
            size = sizes[item]
            options.append(
                (bins, load + size) if load + size <= capacity else (bins + 1, size)
            )
        return min(options, default=(0, capacity))

    return solve(frozenset(range(len(sizes))))[0]


@settings(max_examples=300)
@given(st.lists(st.integers(4, 16) | st.integers(1, 30), max_size=10))
def test_pack_finds_optimal_bin_count(sizes):
    bins = pack(sizes, 30, max_steps=100_000)
    assert sorted(size for items in bins for size in items) == sorted(sizes)
    assert all(sum(items) <= 30 for items in bins)
    assert lower_bound(sizes, 30) <= len(bins) == min_bin_count(sizes, 30)


def test_pack_beats_best_fit_and_falls_back_without_search_budget():
    rng = Random(0)
    sizes = [rng.randint(900, 1800) for _ in range(3000)]
    greedy = best_fit_decreasing(sizes, 4096)
    optimized = pack(sizes, 4096, max_steps=60_000)
    assert len(optimized) < 0.97 * len(greedy)
    assert sorted(size for items in optimized for size in items) == sorted(sizes)
    assert pack(sizes, 4096, max_steps=0) == greedy


@pytest.mark.parametrize(
    ("name", "by_word"), [(TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_documents_round_trip_through_packed_sequences(spark, name, by_word):
    documents = [
        *texts.make_corpus_with_duplicates(),
        *enumerate(EDGE_CASE_TEXTS, 2000),
    ]
    chunks_df = tokenize_into_chunks(
        texts.table(spark, documents), tokenizer_path(name), 1, 512, by_word
    )
    packed_df = pack_chunks(chunks_df, capacity=512, group_size=200)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, TOKEN_TYPE).tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    restored = defaultdict(list)
    for row in packed_df.orderBy("doc_id", "piece").collect():
        assert row.start == len(restored[row.doc_id]) == 512 * row.piece
        restored[row.doc_id] += sequences[row.sequence_id][
            row.offset : row.offset + row.length
        ]

    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    assert restored == {
        doc_id: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for doc_id, text in documents
    }
    assert max(map(len, sequences.values())) <= 512
    assert sum(map(len, sequences.values())) == sum(map(len, restored.values()))


def test_handles_edge_case_rows_and_column_collisions(spark):
    documents_df = texts.with_clashing_columns(
        texts.table(spark, [(None, None), (1, "a"), (1, "a")]), "ids"
    )
    chunks_df = tokenize_into_chunks(
        documents_df, tokenizer_path(), 1, by_word=True
    ).select("doc_id", "length")
    invalid_df = spark.createDataFrame([(2, None), (3, 0)], chunks_df.schema)
    packed_df = pack_chunks(
        texts.with_clashing_columns(chunks_df.union(invalid_df), "group", "offset")
    )
    assert set(
        texts.collect_row_counts(packed_df, "doc_id", "sequence_id", "offset")
    ) == {
        (1, 0, 0),
        (1, 0, 2),
        (None, 0, 4),
        (2, None, None),
        (3, None, None),
    }
    texts.assert_carries_columns(packed_df)


def test_handles_empty_table(spark):
    def tokenize_and_pack(documents_df):
        return pack_chunks(tokenize_into_chunks(documents_df, tokenizer_path(), 1))

    texts.assert_handles_empty_table(spark, tokenize_and_pack, "sequence_id")
