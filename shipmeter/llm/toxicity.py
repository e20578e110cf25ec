"""Train a multi-label toxicity classifier on labelled documents and use it to score a corpus."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.arrays import lengths_to_offsets, stable_argsort
from shipmeter.llm.classifier_chain import TermBags, ClassifierChain
from shipmeter.llm.corpus import Columns, Corpus, map_blocks


def fit_toxicity_chain(
    documents: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_per_label: int = 2500,
    folds: int = 3,
    penalty: float = 0.1,
) -> ClassifierChain:
    """Train a classifier chain that predicts `categories` in the given order.

    `labels` has `doc_id` and one column per category containing 1, 0, or null for unknown.
    Conflicting labels for an id resolve to 1. Training uses a bounded stratified sample: for each
    category, the `max_per_label` positives and `max_per_label` negatives with the lowest id hashes.

    Terms are hashed on the executors and the chain is fitted on the driver. Duplicate texts count
    once and are assigned to a single fold. A category without positive examples is never predicted.
    """
    label_cols = [f"truth_{i}" for i in range(len(categories))]
    labels_by_id = labels.groupBy("doc_id").agg(
        *(
            F.max(F.col(name).cast("double")).alias(label_col)
            for name, label_col in zip(categories, label_cols)
        )
    )
    strata = (
        labels_by_id.filter(F.col(label_col) == value)
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_per_label)
        for label_col in label_cols
        for value in (0, 1)
    )
    sampled_labels = reduce(DataFrame.union, strata).distinct()
    sample = Corpus(documents).rows.join(F.broadcast(sampled_labels), "doc_id")
    features = map_blocks(
        sample.select("text", F.xxhash64("text").alias("digest"), *label_cols),
        _hash_terms,
        ", ".join(f"{label_col} double" for label_col in label_cols)
        + ", digest long, n_words long, terms binary, stride_sizes array<int>",
    )
    deduplicated = features.groupBy("digest", "n_words", "terms", "stride_sizes").agg(
        *(F.max(label_col).alias(label_col) for label_col in label_cols)
    )
    bags, targets, digests = _unpack_training_sample(
        deduplicated.orderBy("digest").toArrow(), label_cols
    )
    return ClassifierChain.fit(bags, categories, targets, digests % folds, penalty)


def score_toxicity(
    documents: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Add a `probabilities` struct with one field per category, and a `rejected` flag.

    A document is rejected if any category in `reject` (default: all) has a probability strictly
    greater than `threshold`. Every row is scored in full without a shuffle, and long texts take the
    score of their most toxic passage. Text without words has probabilities of 0 and is not rejected.
    """
    broadcast_chain = documents.sparkSession.sparkContext.broadcast(chain)
    reject_indices = [
        chain.categories.index(name) for name in reject or chain.categories
    ]
    fields = ",".join(f"`{name}`:double" for name in chain.categories)
    return Corpus(documents).annotate(
        partial(_score_block, broadcast_chain, reject_indices, threshold),
        f"probabilities struct<{fields}>, rejected boolean",
    )


def drop_toxic(
    documents: DataFrame,
    chain: ClassifierChain,
    reject: Sequence[str] | None = None,
    threshold: float = 0.5,
) -> DataFrame:
    """Drop the rows that `score_toxicity` rejects and return the rest unchanged."""
    corpus = Corpus(documents)
    return corpus.restore(
        score_toxicity(corpus.rows, chain, reject, threshold).filter("not rejected")
    )


def _hash_terms(block: pa.RecordBatch) -> Columns:
    bags = TermBags.of(block["text"])
    stride_sizes = np.bincount(bags.strides, minlength=bags.bounds[-1])
    terms_by_text = np.split(
        bags.terms[stable_argsort(bags.strides)],
        lengths_to_offsets(stride_sizes)[bags.bounds[1:-1]],
    )
    return {
        **dict(zip(block.column_names, block.columns)),
        "n_words": bags.n_words,
        "terms": [terms.tobytes() for terms in terms_by_text],
        "stride_sizes": pa.ListArray.from_arrays(bags.bounds, stride_sizes),
    }


def _unpack_training_sample(
    sample: pa.Table, label_cols: list[str]
) -> tuple[TermBags, np.ndarray, np.ndarray]:
    stride_sizes = sample["stride_sizes"].combine_chunks().flatten().to_numpy()
    bags = TermBags(
        np.frombuffer(b"".join(sample["terms"].to_pylist()), np.uint32),
        np.repeat(np.arange(len(stride_sizes), dtype=np.int32), stride_sizes),
        sample["n_words"].to_numpy().copy(),
    )
    targets = np.column_stack(
        [sample[label_col].to_numpy() for label_col in label_cols]
    )
    return bags, targets, sample["digest"].to_numpy().copy()


def _score_block(
    chain: Broadcast, decisive: list[int], threshold: float, block: pa.RecordBatch
) -> Columns:
    probabilities = chain.value.predict(block["text"])
    return {
        "probabilities": pa.StructArray.from_arrays(
            list(probabilities.T), chain.value.categories
        ),
        "rejected": (probabilities[:, decisive] > threshold).any(axis=1),
    }
