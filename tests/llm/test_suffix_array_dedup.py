import tracemalloc
from collections import Counter
from functools import partial
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm import spill
from shipmeter.llm.corpus import KEY, Corpus
from shipmeter.llm.induced_sort import sort_suffixes
from shipmeter.llm.repeats import (
    ByteWindows,
    find_candidate_runs,
    judge_shards,
    with_duplicate_matches,
)
from shipmeter.llm.suffix_array_dedup import remove_repeated_bytes, unique_windows
from tests.llm import texts


def brute_force(documents, length):
    encoded = {doc_id: (text or "").encode() for doc_id, text in documents}
    counts = Counter(
        text[i : i + length]
        for text in encoded.values()
        for i in range(len(text) - length + 1)
    )
    results = {}
    for doc_id, text in encoded.items():
        mask = bytearray(len(text))
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = b"\1" * length
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        results[doc_id] = (
            len(text),
            sum(mask),
            (b"\0" + mask).count(b"\0\1"),
            kept_bytes,
        )
    return results


@pytest.mark.parametrize(
    ("length", "bounds"),
    [
        (200, {}),
        (60, {"shard_bytes": 40_000, "memory_bytes": 1 << 19, "max_anchor_runs": 4}),
        (24, {}),
    ],
)
def test_matches_brute_force_across_resource_limits(spark, length, bounds):
    documents = texts.make_corpus_with_duplicates(length)
    result = remove_repeated_bytes(texts.table(spark, documents), length, **bounds)
    actual_df = result.selectExpr("*", "size(removed_spans) as n_spans")
    assert texts.collect_by_id(
        actual_df, "n_bytes", "n_removed", "n_spans", "kept_bytes"
    ) == brute_force(documents, length)


def test_handles_overlaps_boundaries_duplicate_rows_and_column_collisions(spark):
    duplicate_text, shared_text, split_text = (
        texts.generate_text(Random(seed), 60) for seed in range(3)
    )
    rows = [
        *[(1, duplicate_text)] * 2,
        *[(None, shared_text), (2, f"<{shared_text}>")],
        *[(3, split_text), (4, split_text[:100]), (5, split_text[100:200])],
        *[(6, "x" * 200), (7, "y" * 201)],
    ]
    df = texts.with_clashing_columns(texts.table(spark, rows), "n_bytes")
    result = remove_repeated_bytes(df).cache()
    expected_changes = {None: b"", 2: b"<>", 7: b""}
    assert texts.collect_row_counts(result, "doc_id", "kept_bytes") == Counter(
        (doc_id, expected_changes.get(doc_id, text.encode())) for doc_id, text in rows
    )
    texts.assert_carries_columns(result)


def make_corpus_with_boilerplate():
    """Generate documents with short or long boilerplate, plus some that also share other text."""
    rng = Random(1)
    boilerplate = [texts.generate_text(rng, count) for count in (20, 60)]
    bodies = [
        f"{texts.generate_text(rng, 40)} {boilerplate[i % 2]} {texts.generate_text(rng, 40)}"
        for i in range(200)
    ]
    excerpts = [text[100 + 7 * i :][:190] for i, text in enumerate(bodies[:40])]
    periodic = [
        f"{texts.generate_text(rng, 30)} {'ab' * repeats}!"
        for repeats in range(90, 110)
    ]
    return list(enumerate([*bodies, bodies[50], *excerpts, *periodic]))


@pytest.mark.parametrize("max_anchor_runs", [1, 16])
def test_frequent_passages_and_duplicate_rows_match_brute_force(spark, max_anchor_runs):
    documents = make_corpus_with_boilerplate()
    rows = documents + documents[45:65]
    expected = brute_force(documents, 200)
    result = remove_repeated_bytes(
        texts.table(spark, rows), max_anchor_runs=max_anchor_runs
    )
    assert texts.collect_row_counts(result, "doc_id", "kept_bytes") == Counter(
        (doc_id, expected[doc_id][-1]) for doc_id, _ in rows
    )


def test_frequent_passages_do_not_inflate_sort_input(spark):
    documents = make_corpus_with_boilerplate()
    windows = ByteWindows(200, 40)
    corpus = Corpus(texts.table(spark, documents))
    indexed_bytes = spark.sparkContext.accumulator(0)

    def count_bytes(segments):
        indexed_bytes.add(sum(len(segment.content) for segment in segments))
        return ()

    with_duplicate_matches(
        corpus, find_candidate_runs(corpus, windows), windows, count_bytes, 1 << 20, 16
    ).collect()
    assert 0 < indexed_bytes.value < sum(len(text.encode()) for _, text in documents)


def test_handles_empty_table(spark):
    texts.assert_handles_empty_table(spark, remove_repeated_bytes, "kept_bytes")


@settings(max_examples=150)
@given(
    st.lists(
        st.tuples(st.text("abcdefg", max_size=12), st.integers(1, 12)), max_size=5
    ),
    st.sampled_from([1, 6, 1000]),
    st.sampled_from([64, 1 << 13, 1 << 20]),
)
def test_suffix_array_and_lcp_match_naive_sort(parts, max_prefix, memory_bytes):
    text = "".join(part * repeats for part, repeats in parts).encode()
    symbols = np.frombuffer(text, np.uint8) - ord("a")
    blocks = sort_suffixes(symbols, 7, max_prefix, memory_bytes)
    suffixes = sorted((text[i:] for i in range(len(text))), reverse=True)
    assert [pair for block in blocks for pair in zip(*block)] == [
        (
            len(text) - len(suffix),
            min(len(commonprefix([previous, suffix])), max_prefix),
        )
        for previous, suffix in zip([b"", *suffixes], suffixes)
    ]


def test_suffix_sort_spills_to_disk_when_over_memory_budget():
    symbols = np.random.default_rng(0).integers(0, 4, 1 << 20, np.uint8)
    text = symbols.tobytes()
    memory_bytes = 1 << 20
    n_suffixes = 0
    previous = b"\xff"
    tracemalloc.start()
    for positions, _ in sort_suffixes(symbols, 4, 200, memory_bytes):
        first, last = (text[i : i + 64] for i in positions[[0, -1]])
        assert previous > first >= last
        n_suffixes = n_suffixes + len(positions)
        previous = last
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert n_suffixes == len(symbols)
    assert peak_bytes < 3 * memory_bytes


def test_shard_ten_times_memory_budget_spills_to_disk():
    memory_bytes = 1 << 18
    length = 200
    size = 400
    rng = Random(0)
    contents = [
        bytes(rng.choices(b"ab", k=size)) for _ in range(10 * memory_bytes // size + 1)
    ]
    for target in range(0, len(contents) // 2, 7):
        contents[target] = contents[-target - 1][100:350] + contents[target][250:]
    columns = ["home", "anchor", *KEY, "first", "copies", "content"]
    rows = [(n, n, n, 0, 0, 1, content) for n, content in enumerate(contents)]
    batches = pa.table(list(zip(*rows)), columns).to_batches(100)
    is_unique = np.zeros((len(contents), size - length + 1), bool)

    def iter_batches():
        tracemalloc.start()
        yield from batches
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        assert peak_bytes < 3 * memory_bytes

    index_fn = partial(unique_windows, length, memory_bytes)
    for spans in judge_shards(
        ByteWindows(length, 40), index_fn, 11 * memory_bytes, 88, iter_batches()
    ):
        for doc_id, start, end in zip(spans["_id"], spans["first"], spans["end"]):
            is_unique[doc_id, start:end] = True

    hashes = (
        hash(text[i : i + length])
        for text in contents
        for i in range(is_unique.shape[1])
    )
    _, inverse, counts = np.unique(
        np.fromiter(hashes, np.int64), return_inverse=True, return_counts=True
    )
    assert not is_unique.all() and (is_unique.ravel() == (counts[inverse] == 1)).all()


def test_spill_queue_with_many_bands_preserves_order_with_bounded_memory():
    memory_bytes = 1 << 20
    block_size = 1 << 13
    n_keys = 1 << 12
    priorities = np.sort(
        np.random.default_rng(0).integers(0, n_keys, (100, block_size))
    )
    tuples = np.stack([priorities.ravel(), np.arange(priorities.size)])
    expected = tuples[:, np.argsort(tuples[0], kind="stable")]
    n_popped = 0
    queue = spill.SpillQueue(np.arange(n_keys + 1), np.int64, memory_bytes, block_size)
    tracemalloc.start()
    for batch in np.split(tuples, len(priorities), axis=1):
        queue.push(batch)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    while queue:
        _, popped = queue.pop()
        assert (popped == expected[:, n_popped : n_popped + popped.shape[1]]).all()
        n_popped += popped.shape[1]
    queue.close()
    assert n_popped == priorities.size and peak_bytes < 2 * memory_bytes


def test_spill_files_use_spark_local_dirs(monkeypatch, tmp_path):
    monkeypatch.setenv("SPARK_LOCAL_DIRS", f"{tmp_path}/missing-a,{tmp_path}/missing-b")
    buffer = spill.SpillBuffer(4)
    assert buffer.append(b"held") == (0, 4)
    for trigger_spill in (
        lambda: buffer.append(b"!"),
        lambda: spill.zeros(5, np.uint8, 4),
    ):
        with pytest.raises(FileNotFoundError, match="missing-"):
            trigger_spill()
