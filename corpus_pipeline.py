"""Pipeline that turns raw documents into packed training sequences using `shipmeter.llm`.

Every stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the
`documents`, `labels` and `benchmark` tables. All stages except the last return the retained rows
and preserve the input columns, regardless of their names. Every stage treats null text as empty,
processes text without truncation, treats a null id as a regular id, and accepts an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shipmeter.llm.corpus import Corpus
from shipmeter.llm.decontamination import find_benchmark_passages
from shipmeter.llm.line_dedup import remove_repeated_lines
from shipmeter.llm.near_duplicates import drop_near_duplicates
from shipmeter.llm.queries import packing_plan, read_table, toxicity_chain
from shipmeter.llm.toxicity import drop_toxic
from shipmeter.session import new_shared_path, scratch_folder


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the `labels` table.

    A single toxic passage drops the document, regardless of its length. Documents with no words or
    a score exactly at the threshold are kept. Duplicate rows are kept or dropped together.
    """
    return drop_toxic(docs, toxicity_chain(spark, sf_dir), reject=["toxic"])


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in at least three documents, keeping them only in the last.

    No rows are dropped, even if their text becomes empty. Duplicate rows count as one document.
    If `n_chars` is an integer column, it is recomputed for modified texts; otherwise it is left
    unchanged.
    """
    corpus = Corpus(docs)
    deduplicated = remove_repeated_lines(corpus.rows, keep="last")
    updates = {"text": F.col("kept_text")}
    n_chars_type = next(
        (field.dataType for field in docs.schema if field.name == "n_chars"), None
    )
    if isinstance(n_chars_type, IntegralType):
        updates[corpus.alias("n_chars")] = F.length("kept_text").try_cast(n_chars_type)
    is_changed = F.size("dropped_lines") > 0
    return corpus.restore(
        deduplicated.withColumns(
            {
                name: F.when(is_changed, new).otherwise(F.col(name))
                for name, new in updates.items()
            }
        )
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact or near duplicates.

    Empty texts form a single cluster, and duplicate rows are reduced to one.
    """
    return drop_near_duplicates(docs)


def without_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage, including their duplicate rows.

    The entire document is dropped because the text around a question may contain its answer.
    """
    corpus = Corpus(docs)
    with_hits = find_benchmark_passages(
        corpus.rows, read_table(spark, sf_dir, "benchmark")
    )
    return corpus.restore(with_hits.filter(F.col("n_hit") == 0))


def packed_into_sequences(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Assign each chunk of each row, including duplicate rows, a position in a training sequence.

    Long texts are split into chunks, and an empty text yields only its end token. Other columns
    are dropped.
    """
    return packing_plan(docs)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("near_duplicates", without_near_duplicates),
    ("decontamination", without_contaminated_documents),
    ("packing", packed_into_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`.

    Each stage's output is written to shared storage and read back, so losing an executor recomputes
    at most part of one stage. Only the final output is retained.
    """
    docs = read_table(spark, sf_dir, "documents")
    with scratch_folder(spark, "corpus-stages") as scratch_dir:
        paths = [f"{scratch_dir}/{name}" for name, _ in STAGES[:-1]]
        paths.append(new_shared_path(spark, "corpus"))
        for (_, stage), path in zip(STAGES, paths, strict=True):
            result = stage(spark, docs, sf_dir)
            result.write.option("compression", "zstd").parquet(path)
            docs = spark.read.schema(result.schema).parquet(path)
    return docs
