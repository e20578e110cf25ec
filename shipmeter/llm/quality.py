"""Document quality filtering based on similarity to a trusted sample.

Two multinomial models are fitted over hashed unigrams and bigrams, one on the trusted texts and one
on the whole raw corpus. A document's score is the mean log-likelihood ratio of its n-grams. Runs of
symbols are tokenized like words, so leftover markup and excessive punctuation affect the score. Two
heuristics, on length and repetition, catch problems that a bag-of-n-grams model cannot detect.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.arrays import change_mask, ngram_hashes, ngram_starts, mix64
from shipmeter.llm.corpus import Columns, Corpus, as_bytes, blocks, map_partitions
from shipmeter.llm.words import LETTER_OR_SYMBOL_RUNS, WHITE_SPACE, Words, split_words

_SYMBOLS = b"#*$%&|<>"
_NOT_WORD_CHARACTERS = WHITE_SPACE + bytes(range(0x80, 0xC0))

# Count vectors are summed in slices of this many buckets, so that no single task receives them all.
_SLICE_BUCKETS = 1 << 10


@dataclass(frozen=True)
class LikelihoodRatios:
    """Per-bucket log(trusted / raw probability) for hashed n-grams of up to `order` tokens."""

    order: int
    log_ratios: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the mean log ratio of each text's n-grams, or 0 if it has none."""
        rows, bucket_ids = _hash_ngrams(texts, self.order, len(self.log_ratios))
        sums = np.bincount(rows, self.log_ratios[bucket_ids], len(texts))
        return sums / np.maximum(np.bincount(rows, minlength=len(texts)), 1)


def filter_trusted_documents(
    documents: DataFrame, trusted_ids: DataFrame, max_broadcast_ids: int = 1_000_000
) -> DataFrame:
    """Return the documents whose `doc_id` is in `trusted_ids`.

    Shuffling the texts costs far more than Spark's auto-broadcast threshold assumes, so the ids are
    counted and broadcast up to `max_broadcast_ids`. Above that, a sort-merge join shuffles both
    sides.
    """
    trusted_ids = trusted_ids.select("doc_id").distinct()
    join_strategy = "broadcast" if trusted_ids.count() <= max_broadcast_ids else "merge"
    return documents.join(trusted_ids.hint(join_strategy), "doc_id", "left_semi")


def fit_likelihood_ratios(
    trusted: DataFrame,
    raw: DataFrame,
    order: int = 2,
    n_buckets: int = 1 << 18,
    prior: float = 4.0,
) -> LikelihoodRatios:
    """Fit likelihood ratios from the `text` n-gram counts of both tables, including duplicate rows.

    Each bucket's trusted count is compared with its expected count under the raw corpus. `prior` is
    added to both as additive smoothing, which shrinks rare buckets towards a ratio of 1. If either
    table has no n-grams, all ratios default to 1.
    """
    target, background = (_count_ngrams(df, order, n_buckets) for df in (trusted, raw))
    if not background.any():
        return LikelihoodRatios(order, np.zeros(n_buckets))
    expected = background * (target.sum() / background.sum())
    return LikelihoodRatios(order, np.log((target + prior) / (expected + prior)))


def score_quality(
    documents: DataFrame,
    model: LikelihoodRatios,
    min_score: float = -0.15,
    min_words: int = 20,
    max_repeat_percent: int = 30,
    repeat_window: int = 8,
) -> DataFrame:
    """Add a `quality_score`, text metrics and a `kept` flag to each document.

    Words are delimited by ASCII whitespace. The metrics are `n_words`; `word_chars` (code points in
    words); `n_symbols` (characters in `#*$%&|<>`); `n_dup_lines` (non-blank lines that duplicate an
    earlier line); and `n_repeat_words` (words covered by a duplicate `repeat_window`-word n-gram).

    `base_failed` flags too few words or too many repeated words. Any other document is kept if it
    reaches `min_score`. A null or empty text has metrics and a score of 0, and fails the length
    check.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    with_metrics = Corpus(documents).annotate(
        partial(_compute_quality_metrics, broadcast_model, repeat_window),
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,"
        "quality_score double",
    )
    n_words = F.col("n_words")
    failed = (n_words < min_words) | (
        100 * F.col("n_repeat_words") > max_repeat_percent * n_words
    )
    should_keep = ~failed & (F.col("quality_score") >= min_score)
    return with_metrics.withColumns({"base_failed": failed, "kept": should_keep})


def _hash_ngrams(
    texts: pa.Array, order: int, n_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and hash bucket of every n-gram."""
    tokens = split_words(texts, LETTER_OR_SYMBOL_RUNS)
    token_hashes = tokens.hashes()
    rows = []
    ngrams = []
    for n in range(1, order + 1):
        starts, row_idx = ngram_starts(tokens.bounds, n)
        rows.append(row_idx)
        ngrams.append(ngram_hashes(token_hashes, n)[starts])
    return np.concatenate(rows), (
        (np.concatenate(ngrams) >> 32) * n_buckets >> 32
    ).view(np.int64)


def _count_ngrams(documents: DataFrame, order: int, n_buckets: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = np.zeros(n_buckets, np.int64)
        for block in blocks(batches):
            counts += np.bincount(
                _hash_ngrams(block["text"], order, n_buckets)[1], None, n_buckets
            )
        offsets = range(0, n_buckets, _SLICE_BUCKETS)
        yield {
            "first": offsets,
            "counts": [counts[i : i + _SLICE_BUCKETS].tobytes() for i in offsets],
        }

    schema = "first int, counts binary"
    partial_counts = map_partitions(
        Corpus(documents).rows.select("text"), count_partition, schema
    )
    totals = np.zeros(n_buckets, np.int64)
    for offset, counts in map_partitions(
        partial_counts.repartition("first"), _sum_bucket_counts, schema
    ).collect():
        totals[offset : offset + _SLICE_BUCKETS] = np.frombuffer(counts, np.int64)
    return totals


def _sum_bucket_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for offset, counts in zip(batch["first"].to_pylist(), batch["counts"]):
            sums[offset] = sums.get(offset, 0) + np.frombuffer(
                counts.as_buffer(), np.int64
            )
    yield {
        "first": list(sums),
        "counts": [counts.tobytes() for counts in sums.values()],
    }


def _compute_quality_metrics(
    model: Broadcast, repeat_window: int, block: pa.RecordBatch
) -> Columns:
    texts = as_bytes(block["text"])
    words = split_words(block["text"])
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, _NOT_WORD_CHARACTERS)) for text in texts
        ],
        "n_symbols": [
            len(text) - len(text.translate(None, _SYMBOLS)) for text in texts
        ],
        "n_dup_lines": [_count_repeated_lines(text) for text in texts],
        "n_repeat_words": _count_repeated_words(words, repeat_window),
        "quality_score": model.value.score(block["text"]),
    }


def _count_repeated_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _count_repeated_words(words: Words, window: int) -> np.ndarray:
    starts, rows = ngram_starts(words.bounds, window)
    keys = ngram_hashes(words.hashes(), window)[starts] ^ mix64(rows.astype(np.uint64))
    order = np.argsort(keys)
    duplicate_idx = np.flatnonzero(~change_mask(keys[order]))
    repeated = np.union1d(order[duplicate_idx - 1], order[duplicate_idx])
    newly_covered = np.minimum(np.diff(starts[repeated], prepend=-window), window)
    return np.bincount(rows[repeated], newly_covered, len(words.counts)).astype(
        np.int64
    )
