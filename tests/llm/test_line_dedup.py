from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from shipmeter.llm.line_dedup import BloomFilter, remove_repeated_lines
from shipmeter.operators.sketches import KeyBloomFilter
from tests.llm import texts

FOOTER = "All rights reserved by nobody"


def brute_force(documents, select_owner):
    def normalize(line):
        return line.encode().strip().lower().decode()

    ids_by_line = defaultdict(set)
    for doc_id, text in documents:
        for line in (text or "").split("\n"):
            ids_by_line[normalize(line)].add(doc_id)
    owner_by_line = {
        key: select_owner(ids)
        for key, ids in ids_by_line.items()
        if len(key) >= 20 and len(ids) >= 3
    }
    results = {}
    for doc_id, text in documents:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize(line), doc_id) == doc_id
        ]
        results[doc_id] = len(lines), "\n".join(kept_lines)
    return results


@pytest.mark.parametrize(
    ("options", "keeper"), [({"keep": "last"}, max), ({"max_filter_bytes": 8}, min)]
)
def test_matches_brute_force_with_broadcast_or_joined_filter(spark, options, keeper):
    rng = Random(0)
    line_pool = [texts.generate_text(rng, 6) for _ in range(150)]
    line_pool += [
        FOOTER,
        f"\t{FOOTER.upper()} \r",
        "é" * 19,
        "é" * 20,
        "É" * 20,
        "",
        "short",
    ] * 3
    documents = [(i, "\n".join(rng.choices(line_pool, k=5))) for i in range(80)]
    documents += [
        (80, None),
        (81, ""),
        (82, "\n"),
        (83, "\n".join([FOOTER, "x"] * 20_000)),
    ]
    result = remove_repeated_lines(texts.table(spark, documents), **options)
    assert texts.collect_by_id(result, "n_lines", "kept_text") == brute_force(
        documents, keeper
    )


def test_duplicate_rows_count_once_and_null_ids_sort_last(spark):
    line = "A line that two documents share"
    rows = [
        *[(1, line)] * 3,
        (2, line),
        (3, f"a\n{FOOTER}"),
        (4, FOOTER),
        (None, FOOTER),
    ]
    input_df = texts.with_clashing_columns(texts.table(spark, rows), "kept_text")
    result = remove_repeated_lines(input_df, keep="last")
    assert texts.collect_row_counts(result, "doc_id", "kept_text") == Counter(
        [*rows[:4], (3, "a"), (4, ""), (None, FOOTER)]
    )
    texts.assert_carries_columns(result)


def test_unchanged_documents_bypass_join(spark, monkeypatch):
    original_screen = KeyBloomFilter.screen
    join_row_counts = []

    def screen_spy(self, df):
        join_row_counts.append(original_screen(self, df).count())
        return original_screen(self, df)

    monkeypatch.setattr(KeyBloomFilter, "screen", screen_spy)
    rows = [(i, FOOTER if i < 10 else f"A line that only {i} has") for i in range(2000)]
    assert (
        remove_repeated_lines(texts.table(spark, rows))
        .filter("kept_text != ''")
        .count()
        == 1991
    )
    assert 9 <= sum(join_row_counts) < 40


def test_empty_table(spark):
    texts.assert_handles_empty_table(spark, remove_repeated_lines, "kept_text")


def test_bloom_filter_has_no_false_negatives_and_few_false_positives():
    members, non_members = np.random.default_rng(0).integers(
        0, 1 << 64, (2, 20_000), np.uint64
    )
    bloom = BloomFilter.empty(len(members) * 16 // 64)
    bloom.add(members)
    assert bloom.may_hold(members).all()
    assert bloom.may_hold(non_members).mean() < 0.01
