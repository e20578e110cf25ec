import html
import re
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

from shipmeter.llm import queries, sql
from tests.llm import texts
from tests.llm.test_personal_data import find_regex_matches
from tests.llm.test_suffix_array_dedup import (
    brute_force as repeated_bytes_by_brute_force,
)


@pytest.fixture(scope="module")
def folder(data_dir):
    return str(data_dir / "sf0.001")


@pytest.fixture(scope="module")
def documents(spark, folder):
    return (
        queries.read_table(spark, folder, "documents")
        .select("doc_id", "text")
        .collect()
    )


@pytest.mark.parametrize(
    "name",
    [
        "near_duplicate_classes",
        "repeated_passages",
        "repeated_lines",
        "benchmark_overlap",
        "source_divergence",
        "nearest_embeddings",
    ],
)
def test_query_matches_reference_sql(spark, data_dir, name):
    conn = duckdb.connect()
    dataset_dir = data_dir / "sf0.01"
    for table in ("documents", "benchmark", "embeddings"):
        conn.execute(f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'")
    expected = conn.sql(getattr(sql, name.upper()))
    result = getattr(queries, name)(spark, str(dataset_dir))
    assert result.columns == expected.columns
    assert texts.collect_row_counts(result, "*") == Counter(expected.fetchall())


def test_repeated_bytes_match_brute_force(spark, folder, documents):
    result = queries.repeated_bytes(spark, folder)
    assert texts.collect_by_id(
        result, "n_bytes", "n_removed", "n_spans", "kept_sha256"
    ) == {
        doc_id: (*counts, sha256(kept_bytes).hexdigest())
        for doc_id, (*counts, kept_bytes) in repeated_bytes_by_brute_force(
            documents, 200
        ).items()
    }


def test_personal_data_matches_reference_regexes(spark, folder, documents):
    actual = texts.collect_by_id(
        queries.personal_data(spark, folder), "n_email", "base_sha256", "spans"
    )
    for doc_id, text in documents:
        spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end, _ in find_regex_matches(text)
        )
        assert actual[doc_id] == (
            spans.count("email"),
            sha256(spans.encode()).hexdigest(),
            spans,
        )


def test_quality_predictions_match_labels(spark, folder):
    labels_df = queries.read_table(spark, folder, "labels")
    scored_df = (
        queries.quality_verdicts(spark, folder)
        .filter("not base_failed")
        .join(labels_df, "doc_id")
    )
    assert set(texts.collect_row_counts(scored_df, "quality", "kept")) == {
        (0, False),
        (1, True),
    }


def test_packing_uses_minimum_sequence_count(spark, folder):
    chunks = queries.packed_pieces(spark, folder).collect()
    n_tokens = sum(chunk.length for chunk in chunks)
    assert len({chunk.sequence_id for chunk in chunks}) == -(
        -n_tokens // queries.SEQUENCE_TOKENS
    )


def test_page_articles_match_regex_extraction(spark, folder):
    def extract_article(page_html):
        paragraphs = re.split(
            "<p>", re.search("<article>(.*)</article>", page_html, re.DOTALL)[1]
        )
        cleaned = (
            " ".join(html.unescape(re.sub("<.*?>", "", p)).split()) for p in paragraphs
        )
        return "\n".join(filter(None, cleaned))

    pages = queries.read_table(spark, folder, "pages").collect()
    assert texts.collect_row_counts(
        queries.page_articles(spark, folder), "page_id", "url", "text"
    ) == Counter((page.page_id, page.url, extract_article(page.html)) for page in pages)


def test_toxicity_predictions_cover_every_document(spark, folder, documents):
    predictions = texts.collect_by_id(
        queries.toxicity_verdicts(spark, folder), "toxic", "p_toxic"
    )
    assert len(predictions) == len(documents)
    assert {
        (toxic, probability > 0.5) for toxic, probability in predictions.values()
    } == {(True, True), (False, False)}
