"""Deduplicate long passages with suffix automata, keeping the first occurrence in the corpus.

Streaming every document through every shard's automaton would be quadratic in the corpus size, so
anchors (see `repeats`) determine which shard a span of text can match.

- The most frequent passages form *reference shards* of bounded size. Their automata are broadcast,
  and documents are streamed through them to compute matching statistics. Text that matches an
  earlier reference passage is resolved map-side and is never shuffled.
- The remaining text is shuffled to shards by anchor. Each shard's automaton is built in corpus
  order, which gives every fragment's matching statistics against all preceding text.
"""

from __future__ import annotations

import pickle
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import partial
from itertools import groupby

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shipmeter.llm.corpus import (
    KEY,
    KEY_SCHEMA,
    Columns,
    Corpus,
    as_bytes,
    as_columns,
    as_tuples,
    document_keys,
    map_blocks,
    map_groups,
)
from shipmeter.llm.repeats import (
    DocumentKey,
    Fragment,
    AnchorRun,
    WordWindows,
    find_candidate_runs,
    removed_spans,
    with_duplicate_matches,
)
from shipmeter.llm.spans import (
    SPANS_TYPE,
    Span,
    merge_spans,
    slice_outside_spans,
    total_length,
)
from shipmeter.llm.suffix_automaton import SuffixAutomaton

_REFERENCE_SHARDS = 8
_TIE_BREAK_BUCKETS = 64


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = 20,
    max_broadcast_words: int = 1 << 19,
    shard_bytes: int = 1 << 20,
    max_anchor_runs: int = 4096,
) -> DataFrame:
    """Remove every window of `min_words` consecutive words that also occurs earlier in the corpus.

    Occurrences are ordered by document id, then start offset. They may overlap, and all are matched
    against the original input. Words are split on ASCII whitespace and compared exactly.

    Adds `n_words`, `n_removed`, `removed_spans` (maximal spans in word offsets) and `kept_text`
    (the remaining words joined by spaces). Null text has no words, and duplicate rows do not count
    as earlier occurrences of each other.

    `max_broadcast_words` limits the combined size of the broadcast automata, `shard_bytes` the
    shard size, and `max_anchor_runs` the runs per anchor in a shard. They affect performance only,
    never the result.
    """
    corpus = Corpus(documents)
    windows = WordWindows(min_words, max(min_words * 2 // 5, 1))
    candidate_runs = find_candidate_runs(corpus, windows)
    references = documents.sparkSession.sparkContext.broadcast(
        _build_reference_shards(corpus, candidate_runs, windows, max_broadcast_words)
    )
    index_shard = partial(_find_first_occurrences, min_words)
    prefilter = partial(_filter_unresolved_runs, min_words, references)
    return corpus.annotate(
        partial(_rewrite, windows),
        f"n_words long, n_removed long, removed_spans {SPANS_TYPE}, kept_text string",
        with_duplicate_matches(
            corpus,
            candidate_runs,
            windows,
            index_shard,
            shard_bytes,
            max_anchor_runs,
            prefilter,
        ),
    )


@dataclass(eq=False)
class _ReferenceShard:
    """A suffix automaton of passages, with each passage's automaton offset and corpus location."""

    automaton: SuffixAutomaton = field(default_factory=SuffixAutomaton)
    positions: list[int] = field(default_factory=list)
    origins: list[tuple[DocumentKey, int]] = field(default_factory=list)

    def add(self, document: DocumentKey, start: int, words: Sequence[bytes]) -> None:
        self.positions.append(len(self.automaton))
        self.origins.append((document, start))
        self.automaton.add(words)

    def earlier_windows(
        self, document: DocumentKey, start: int, words: Sequence[bytes], min_words: int
    ) -> Iterator[int]:
        """Yield the document offsets of windows that match an earlier occurrence in this shard.

        `start` is the offset of `words` within `document`.
        """
        statistics = self.automaton.matching_statistics(words)
        for end, (length, position) in enumerate(statistics, start + 1):
            if length >= min_words:
                passage_idx = bisect_right(self.positions, position) - 1
                source_doc, source_start = self.origins[passage_idx]
                if (
                    source_doc,
                    source_start + position - self.positions[passage_idx],
                ) < (document, end - length):
                    yield end - min_words


def _build_reference_shards(
    corpus: Corpus, candidate_runs: DataFrame, windows: WordWindows, max_words: int
) -> dict[int, _ReferenceShard]:
    """Map each of the most frequent anchors to a reference shard containing its first run."""
    max_run_words = 2 * windows.length - windows.gram
    top_anchors = _filter_top_anchors(
        candidate_runs.filter("is_origin"), max_words // max_run_words
    )
    runs_by_document = top_anchors.groupBy(*KEY).agg(
        F.collect_list(F.struct("first", "end", "anchor")).alias("runs")
    )
    passages = map_blocks(
        corpus.keyed.select(*KEY, "text").join(F.broadcast(runs_by_document), KEY),
        partial(_extract_passages, windows.length),
        f"{KEY_SCHEMA}, first int, content binary, anchors array<long>",
    )
    sharded_passages = passages.distinct().withColumn(
        "shard", F.pmod(F.hash(*KEY), F.lit(_REFERENCE_SHARDS))
    )
    serialized_shards = map_groups(
        sharded_passages,
        ["shard"],
        _build_reference,
        "shard binary, anchors array<long>",
    )
    shard_by_anchor = {}
    for payload, anchors in serialized_shards.collect():
        shard_by_anchor.update(dict.fromkeys(anchors, pickle.loads(payload)))
    return shard_by_anchor


def _filter_top_anchors(origin_runs: DataFrame, limit: int) -> DataFrame:
    """Keep at most `limit` of the anchors with the highest totals, using a partition-local filter.

    A global top-k would send `limit` rows from every partition to a single task. Instead, build a
    histogram of a few thousand buckets, breaking ties between similar totals by hash, and use the
    highest bucket that does not fit as the cutoff.
    """
    bucket = F.floor(2 * F.log2("total")) * _TIE_BREAK_BUCKETS + F.pmod(
        F.hash("anchor"), _TIE_BREAK_BUCKETS
    )
    for bucket_id, count in sorted(
        origin_runs.groupBy(bucket).count().collect(), reverse=True
    ):
        if (limit := limit - count) < 0:
            return origin_runs.filter(bucket > bucket_id)
    return origin_runs


def _extract_passages(min_words: int, block: pa.RecordBatch) -> Columns:
    passages = []
    rows = zip(document_keys(block), as_bytes(block["text"]), as_tuples(block["runs"]))
    for document, text, runs in rows:
        words = text.split()
        anchors = sorted(anchor for _, _, anchor in runs)
        for start, end in merge_spans(
            (start, end + min_words - 1) for start, end, _ in runs
        ):
            passages.append((*document, start, b" ".join(words[start:end]), anchors))
            anchors = []
    return as_columns(passages, *KEY, "first", "content", "anchors")


def _build_reference(passages: pa.Table) -> Columns:
    shard = _ReferenceShard()
    rows = zip(
        document_keys(passages),
        passages["first"].to_pylist(),
        as_bytes(passages["content"]),
    )
    for document, start, content in sorted(rows):
        shard.add(document, start, content.split())
    anchors = passages["anchors"].combine_chunks().flatten().to_pylist()
    return {"shard": [pickle.dumps(shard)], "anchors": [anchors]}


def _filter_unresolved_runs(
    min_words: int,
    references: Broadcast,
    document: DocumentKey,
    words: list[bytes],
    runs: list[AnchorRun],
) -> Iterator[AnchorRun]:
    runs_by_shard = defaultdict(list)
    for run in runs:
        runs_by_shard[references.value.get(run.anchor)].append(run)
    yield from runs_by_shard.pop(None, ())

    for shard, shard_runs in runs_by_shard.items():
        resolved: set[int] = set()
        for start, end in merge_spans(
            (run.first, run.end + min_words - 1) for run in shard_runs
        ):
            resolved.update(
                shard.earlier_windows(document, start, words[start:end], min_words)
            )
        for run in shard_runs:
            for start, end in _flags_to_spans(
                offset not in resolved for offset in range(run.first, run.end)
            ):
                yield run._replace(first=run.first + start, end=run.first + end)


def _find_first_occurrences(
    min_words: int, pieces: list[Fragment]
) -> Iterator[tuple[Fragment, Span]]:
    automaton = SuffixAutomaton()
    for fragment in pieces:
        match_lengths = automaton.add(fragment.content.split())
        for span in _flags_to_spans(
            length < min_words for length in match_lengths[min_words - 1 :]
        ):
            yield fragment, span


def _flags_to_spans(flags: Iterable[bool]) -> Iterator[Span]:
    start = 0
    for flag, group in groupby(flags):
        end = start + len(list(group))
        if flag:
            yield start, end
        start = end


def _rewrite(windows: WordWindows, block: pa.RecordBatch) -> Columns:
    results = []
    for text, spans in zip(as_bytes(block["text"]), removed_spans(block, windows)):
        words = text.split()
        kept_text = b" ".join(map(b" ".join, slice_outside_spans(words, spans)))
        results.append((len(words), total_length(spans), spans, kept_text))
    return as_columns(results, "n_words", "n_removed", "removed_spans", "kept_text")
