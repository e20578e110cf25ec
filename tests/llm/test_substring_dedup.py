from collections import Counter
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shipmeter.llm.substring_dedup import remove_repeated_passages
from shipmeter.llm.suffix_automaton import SuffixAutomaton
from tests.llm import texts


def brute_force(documents, length):
    seen, results = set(), {}
    for doc_id, text in sorted(documents):
        words, removed_indices = (text or "").split(), set()
        for start in range(len(words) - length + 1):
            window = tuple(words[start : start + length])
            if window in seen:
                removed_indices.update(range(start, start + length))
            seen.add(window)
        kept_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        results[doc_id] = len(words), len(removed_indices), kept_text
    return results


@pytest.mark.parametrize(
    ("length", "bounds"),
    [
        (20, {}),
        (20, {"max_broadcast_words": 0, "shard_bytes": 500, "max_anchor_runs": 4}),
        (7, {"max_broadcast_words": 200, "max_anchor_runs": 10}),
    ],
)
def test_matches_brute_force_across_resource_limits(spark, length, bounds):
    documents = texts.make_corpus_with_duplicates(length)
    result = remove_repeated_passages(texts.table(spark, documents), length, **bounds)
    assert texts.collect_by_id(
        result, "n_words", "n_removed", "kept_text"
    ) == brute_force(documents, length)


def test_handles_duplicate_rows_null_ids_and_column_collisions(spark):
    text = texts.generate_text(Random(0), 30)
    df = texts.table(spark, [(None, text), (4, text), (4, text), (6, f"new {text}")])
    result = remove_repeated_passages(
        texts.with_clashing_columns(df, "N_Words")
    ).cache()
    assert texts.collect_row_counts(result, "doc_id", "kept_text") == Counter(
        {(4, text): 2, (6, "new"): 1, (None, ""): 1}
    )
    assert result.filter("doc_id = 6").first().removed_spans == [(1, 31)]
    texts.assert_carries_columns(result)


def test_handles_empty_table(spark):
    texts.assert_handles_empty_table(spark, remove_repeated_passages, "kept_text")


@settings(max_examples=200)
@given(st.lists(st.text("abc", max_size=25), max_size=3), st.text("abcd", max_size=25))
def test_matching_statistics_return_longest_match_and_first_occurrence(passages, query):
    automaton = SuffixAutomaton()
    reference = "|".join(passages)
    for passage in passages:
        automaton.add(passage)
    for end, (length, position) in enumerate(automaton.matching_statistics(query), 1):
        assert length == max(
            size for size in range(end + 1) if query[end - size : end] in reference
        )
        assert position == reference.find(query[end - length : end])
