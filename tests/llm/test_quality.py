import math
from collections import Counter
from itertools import pairwise
from random import Random
from statistics import mean

import pyarrow as pa
import pytest

from shipmeter.llm.quality import fit_likelihood_ratios, score_quality
from tests.llm import texts

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(text):
    words = text.split()
    lines = [line for line in text.split("\n") if line.split()]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + offset
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        n_repeat_words,
        len(words) < 20 or 100 * n_repeat_words > 30 * len(words),
    )


def sample(rng, count):
    """Generate documents, corrupting every fourth with pipe separators or uppercase and "!!"."""
    corruptions = [
        lambda text: text.replace(" ", " | "),
        lambda text: text.upper().replace(" ", "!! "),
    ]
    clean_texts = [texts.generate_text(rng, 80, vocabulary=60) for _ in range(count)]
    return [
        (i, text if i % 4 else rng.choice(corruptions)(text))
        for i, text in enumerate(clean_texts)
    ]


@pytest.fixture(scope="module")
def model(spark):
    raw_df = texts.table(spark, sample(Random(0), 400))
    return fit_likelihood_ratios(raw_df.filter("doc_id % 4 = 1"), raw_df)


def test_keeps_held_out_documents_similar_to_trusted_corpus(spark, model):
    result = score_quality(texts.table(spark, sample(Random(1), 100)), model)
    assert texts.collect_by_id(result, "kept") == {i: (i % 4 != 0,) for i in range(100)}


def test_counts_match_brute_force(spark, model):
    documents = [
        *texts.make_corpus_with_duplicates(),
        (2000, "a <b> #\n \n \na <b> #\na <b> # \n$"),
    ]
    assert texts.collect_by_id(
        score_quality(texts.table(spark, documents), model), *COUNTS
    ) == {doc_id: brute_force(text or "") for doc_id, text in documents}


def test_score_is_mean_log_ratio(spark):
    raw_df = texts.table(spark, [(1, "a a a b"), (2, "b b b b"), (3, None)])
    unigram_model = fit_likelihood_ratios(
        raw_df.filter("doc_id = 1"), raw_df, order=1, prior=1.0
    )
    a, b = math.log(4 / 2.5), math.log(2 / 3.5)
    assert unigram_model.score(pa.array(["a", "a b b", None])) == pytest.approx(
        [a, (a + 2 * b) / 3, 0]
    )


def test_bigram_scores_match_brute_force(spark):
    def ngrams(text):
        return [*text.split(), *pairwise(text.split())]

    rng = Random(3)
    rows = [(i, texts.generate_text(rng, 30, vocabulary=4 + i % 2)) for i in range(20)]
    trusted, raw = (
        Counter(g for _, text in rows[::step] for g in ngrams(text)) for step in (2, 1)
    )
    scale = trusted.total() / raw.total()
    log_ratios = {
        ngram: math.log((trusted[ngram] + 4) / (raw[ngram] * scale + 4))
        for ngram in raw
    }
    df = texts.table(spark, rows)
    score_fn = fit_likelihood_ratios(df.filter("doc_id % 2 = 0"), df).score
    expected = [mean(map(log_ratios.get, ngrams(text))) for _, text in rows]
    assert score_fn(pa.array([text for _, text in rows])) == pytest.approx(expected)


def test_keeps_document_at_threshold(spark, model):
    df = texts.table(spark, sample(Random(2), 1))
    score = score_quality(df, model).first().quality_score
    assert score_quality(df, model, score).first().kept
    assert not score_quality(df, model, math.nextafter(score, math.inf)).first().kept


def test_handles_edge_case_rows_and_column_collisions(spark, model):
    df = texts.table(spark, [(None, None), *[(1, sample(Random(2), 2)[1][1])] * 2])
    result = score_quality(texts.with_clashing_columns(df, "Kept", "n_words"), model)
    assert texts.collect_row_counts(result, "doc_id", "kept") == {
        (None, False): 1,
        (1, True): 2,
    }
    texts.assert_carries_columns(result)


def test_empty_tables_produce_zero_log_ratios(spark):
    empty_model = fit_likelihood_ratios(texts.table(spark, []), texts.table(spark, []))
    assert not empty_model.log_ratios.any()
    texts.assert_handles_empty_table(
        spark, lambda df: score_quality(df, empty_model), "kept"
    )
