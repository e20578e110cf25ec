"""Run each operator on a folder of Parquet tables and reduce its output to counts and digests.

The digests let two runs be compared without storing the texts. The tables are `documents`
(doc_id, text, lang, source), `labels` (doc_id, quality, toxic), `benchmark` (item_id, text),
`pages` (page_id, url, html) and `embeddings` (vec_id, embedding).
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterable, Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shipmeter.llm.classifier_chain import ClassifierChain
from shipmeter.llm.conversation_repair import audit_report, repair_conversations
from shipmeter.llm.decontamination import find_benchmark_passages
from shipmeter.llm.grouping import stream_groups
from shipmeter.llm.html_extraction import extract_main_text, fit_extractor
from shipmeter.llm.line_dedup import remove_repeated_lines
from shipmeter.llm.near_duplicates import similarity_classes
from shipmeter.llm.packing import pack_chunks
from shipmeter.llm.personal_data import PII_KINDS, find_personal_data
from shipmeter.llm.quality import (
    fit_likelihood_ratios,
    score_quality,
    filter_trusted_documents,
)
from shipmeter.llm.source_divergence import (
    count_terms,
    find_overrepresented_terms,
    compute_source_distances,
)
from shipmeter.llm.substring_dedup import remove_repeated_passages
from shipmeter.llm.suffix_array_dedup import remove_repeated_bytes
from shipmeter.llm.tokens import tokenize_into_chunks
from shipmeter.llm.toxicity import fit_toxicity_chain, score_toxicity
from shipmeter.llm.vector_search import quantise, top_inner_products
from shipmeter.operators.joins import join_null_safe

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
SEQUENCE_TOKENS = 4096
QUERY_EVERY = 100


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table `name` from `folder`."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at 0.8 similarity on five-word shingles."""
    return similarity_classes(_read_texts(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping the first occurrence, and return per-document stats."""
    return remove_repeated_passages(_read_texts(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Remove all occurrences of duplicate 200-byte substrings and return per-document stats."""
    return remove_repeated_bytes(_read_texts(spark, folder)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        _array_size("removed_spans").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate lines found in 3+ documents, keeping the last, and return per-document stats."""
    return remove_repeated_lines(_read_texts(spark, folder), keep="last").select(
        "doc_id",
        "n_lines",
        _array_size("dropped_lines").alias("n_dropped"),
        F.sha2("kept_text", 256).alias("kept_sha256"),
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's unobfuscated PII by kind and list all spans, obfuscated or not."""

    def format_spans(matches: Column) -> Column:
        spans = F.transform(matches, lambda x: F.concat_ws(":", x.kind, x.start, x.end))
        return F.array_join(spans, ",")

    def count_matches(kind: str) -> Column:
        return _array_size(F.filter(direct_matches, lambda x: x.kind == kind)).alias(
            f"n_{kind}"
        )

    direct_matches = F.filter("identifiers", lambda x: ~x.disguised)
    return find_personal_data(_read_texts(spark, folder)).select(
        "doc_id",
        *map(count_matches, PII_KINDS),
        F.sha2(format_spans(direct_matches), 256).alias("base_sha256"),
        format_spans(F.col("identifiers")).alias("spans"),
    )


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's words in ten-word benchmark passages and report the matched items."""
    benchmark = read_table(spark, folder, "benchmark")
    return find_benchmark_passages(_read_texts(spark, folder), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        _array_size("item_ids").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Flag the documents to keep, using those labelled as high quality as the trusted sample."""
    documents = _read_texts(spark, folder)
    trusted_labels = read_table(spark, folder, "labels").filter(F.col("quality") == 1)
    model = fit_likelihood_ratios(
        filter_trusted_documents(documents, trusted_labels), documents
    )
    return score_quality(documents, model).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "quality_score",
    )


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of every document chunk after packing into 4,096-token sequences."""
    return packing_plan(_read_texts(spark, folder))


def packing_plan(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize and pack documents, replacing token ids with a checksum to avoid shuffling them.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks = tokenize_into_chunks(
        documents, tokenizer_path, END_OF_DOCUMENT, SEQUENCE_TOKENS, by_word=True
    )
    return pack_chunks(
        chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    pages = read_table(spark, folder, "pages").select("page_id", "url", "html")
    return extract_main_text(pages, fit_extractor(pages)).drop("html")


def toxicity_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's `toxic` flag and the classifier chain's per-category probabilities."""
    scored = score_toxicity(
        _read_texts(spark, folder), toxicity_chain(spark, folder), reject=["toxic"]
    )
    return scored.select(
        "doc_id",
        F.col("rejected").alias("toxic"),
        F.col("probabilities.toxic").alias("p_toxic"),
        F.col("probabilities.spam").alias("p_spam"),
    )


def toxicity_chain(spark: SparkSession, folder: str) -> ClassifierChain:
    """Fit a classifier chain on the two categories derived from `labels`: spam, then toxic."""
    labels = read_table(spark, folder, "labels").withColumn(
        "spam", 1 - F.col("quality")
    )
    return fit_toxicity_chain(_read_texts(spark, folder), labels, ["spam", "toxic"])


def conversation_audit(turns: DataFrame) -> DataFrame:
    """Report each conversation's errors and edits, with a digest of its repaired `role:text` lines.

    Partial digests cannot be merged, so the segments of a long conversation are streamed through
    the hash function in order.
    """

    def hash_segments(transcripts: Iterable[tuple[int, str]]) -> Iterator[tuple[str]]:
        hasher = hashlib.sha256()
        for i, text in enumerate(text for _, text in transcripts if text):
            hasher.update((f"\n{text}" if i else text).encode())
        yield (hasher.hexdigest(),)

    retained_turns = F.filter("edits", lambda turn: turn.edit != "D")
    lines = F.transform(
        retained_turns, lambda turn: F.concat_ws(":", turn.role, turn.text)
    )
    segments = repair_conversations(turns).withColumn(
        "lines", F.array_join(lines, "\n")
    )
    multi_segment = segments.filter(~F.col("whole"))
    streamed = stream_groups(
        multi_segment,
        ["conv_id"],
        ["segment"],
        ["lines"],
        hash_segments,
        "streamed string",
    )
    hashed = segments.withColumn("direct", F.when(F.col("whole"), F.sha2("lines", 256)))
    report = audit_report(hashed, F.max("direct").alias("direct"))
    return (
        join_null_safe(report, streamed.hint("merge"), ["conv_id"], "left")
        .withColumn("repaired_sha256", F.coalesce("direct", "streamed"))
        .drop("direct", "streamed")
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return each source's distances to same-language sources and top 50 overrepresented terms."""

    def to_report_rows(name: str, df: DataFrame, item: str, value: str) -> DataFrame:
        columns = (
            F.lit(name).alias("part"),
            F.col(item).alias("item"),
            F.col(value).alias("value"),
        )
        return df.select("lang", "source", *columns, "rank")

    terms = count_terms(read_table(spark, folder, "documents"))
    pairs = to_report_rows("pair", compute_source_distances(terms), "other", "distance")
    return pairs.union(
        to_report_rows("term", find_overrepresented_terms(terms), "term", "excess")
    )


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10 inner products for every 100th embedding, quantised in steps of 1/1024."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select("vec_id", quantise("embedding").alias("vector"))
    return top_inner_products(
        vectors, vectors.filter(F.col("vec_id") % QUERY_EVERY == 0)
    )


def _read_texts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "documents").select("doc_id", "text")


def _array_size(column: Column | str) -> Column:
    return F.size(column).cast("long")
