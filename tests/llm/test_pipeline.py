"""Corpus pipeline tests. Documents are synthetic, with a nonsense word in place of an insult."""

from random import Random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm import texts

FOOTER = "This footer is on three of the documents"
QUESTION = texts.generate_text(Random(9), 15)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = Random(0)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    bodies = [texts.generate_text(rng, 80, 400) for _ in range(70)]
    overrides = {
        **{doc_id: bodies[doc_id] + " grobnak" * 3 for doc_id in range(50, 70)},
        **{doc_id: f"{bodies[doc_id]}\n{FOOTER}" for doc_id in (1, 2, 3)},
        10: bodies[9],
        11: bodies[9] + " edited",
        20: f"{bodies[20]} {QUESTION}",
    }
    tables = {
        "documents": texts.table(
            spark, {**dict(enumerate(bodies)), **overrides}.items()
        ).withColumn("n_chars", F.length("text").cast("long")),
        "labels": spark.range(30, 65).selectExpr(
            "id doc_id", "1 quality", "int(id >= 50) toxic"
        ),
        "benchmark": spark.createDataFrame(
            [(1, QUESTION)], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_only_clean_documents_are_packed(spark, folder):
    packed_df = corpus_pipeline.run(spark, folder)
    assert set(texts.collect_by_id(packed_df)) == set(range(50)) - {10, 11, 20}


def test_line_deduplication_updates_text_and_char_count(spark, folder):
    documents_df = spark.read.parquet(f"{folder}/documents.parquet")
    rows = corpus_pipeline.without_repeated_lines(spark, documents_df, folder).collect()
    assert [row.doc_id for row in rows if FOOTER in row.text] == [3]
    assert len(rows) == 70 and all(row.n_chars == len(row.text) for row in rows)


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_table(spark, folder, name, stage):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        *[(3, "twice")] * 2,
        (4, "w3 " * 30_000),
    ]
    documents_df = texts.with_clashing_columns(
        texts.table(spark, rows), "kept_text", "n_hit", "rejected", "n_chars"
    )
    result = stage(spark, documents_df, folder)
    if name == "packing":
        assert {row.doc_id for row in result.collect()} == {1, 2, 3, 4, None}
    else:
        expected = {*rows} - {(2, "")} if name == "near_duplicates" else rows
        assert result.dtypes == documents_df.dtypes
        assert sorted(result.select("doc_id", "text").collect(), key=str) == sorted(
            texts.table(spark, expected).collect(), key=str
        )
    assert stage(spark, documents_df.limit(0), folder).collect() == []
