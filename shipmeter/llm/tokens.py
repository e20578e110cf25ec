"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

import os
from functools import cached_property, partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shipmeter.llm.arrays import lengths_to_offsets, owners, concat_ranges
from shipmeter.llm.corpus import Columns, Corpus, map_blocks
from shipmeter.llm.words import split_words

TOKEN_TYPE = np.dtype("<u4")

_WORD_CACHE_SIZE = 1 << 20
_BLOCK_BYTES = 4 << 20

# Uncached words are encoded as one string, with this sentinel after each to mark where its ids end.
_SEPARATOR = "\x01"
_WORDS_PER_CALL = 512


def tokenize_into_chunks(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    max_tokens: int = 4096,
    by_word: bool = False,
) -> DataFrame:
    """Return one row per token chunk: `doc_id`, zero-based `piece`, `start`, `length` and `ids`.

    `end_id` is appended to each document's token ids, so null or empty text yields one token. Only
    documents longer than `max_tokens` are split, and duplicate rows each produce their own chunks.
    `ids` holds little-endian unsigned 32-bit integers. The `tokenizers` file is read on the driver
    and broadcast, so executors do not need a copy.

    Set `by_word` if the tokenizer drops whitespace and never merges tokens across it. Each distinct
    word is then encoded once and cached, which gives the same ids several times faster.
    """
    encoder = _CachingEncoder(Path(tokenizer_file).read_text("utf-8"), by_word)
    broadcast_encoder = documents.sparkSession.sparkContext.broadcast(encoder)
    return map_blocks(
        Corpus(documents).rows.select(F.col("doc_id").cast("long"), "text"),
        partial(_tokenize_block, broadcast_encoder, end_id, max_tokens),
        "doc_id long, piece int, start long, length long, ids binary",
        _BLOCK_BYTES,
    )


class _CachingEncoder:
    """A tokenizer with a bounded word cache that persists for the lifetime of its Python worker."""

    def __init__(self, tokenizer_json: str, by_word: bool) -> None:
        self._definition = tokenizer_json
        self._by_word = by_word
        self._words = pa.array([], pa.large_binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._by_word:
            words = split_words(texts)
            dict_encoded = words.to_arrow().dictionary_encode()
            id_lists = self._look_up(dict_encoded.dictionary).take(dict_encoded.indices)
            text_offsets = words.bounds
        else:
            id_lists = self._encode_each(texts.fill_null("").to_pylist())
            text_offsets = np.arange(len(texts) + 1)
        return id_lists.flatten().to_numpy(), id_lists.offsets.to_numpy()[text_offsets]

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of distinct `words`, encoding any cache misses.

        Frequent words tend to appear early, so the cache keeps its first entries and never evicts.
        """
        word_indices = (
            pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        )
        cache_hits = np.flatnonzero(word_indices >= 0)
        is_new = np.ones(len(words), bool)
        is_new[word_indices[cache_hits]] = False
        new_words = words.filter(is_new)
        new_ids = [
            self._encode_words(new_words.slice(start, _WORDS_PER_CALL))
            for start in range(0, len(new_words), _WORDS_PER_CALL)
        ]
        id_lists = pa.concat_arrays([self._ids.take(cache_hits), *new_ids])
        if (
            len(self._words) < _WORD_CACHE_SIZE
            and self._ids.nbytes < 32 * _WORD_CACHE_SIZE
        ):
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return id_lists.take(
            np.argsort(np.append(word_indices[cache_hits], np.flatnonzero(is_new)))
        )

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        texts = words.cast(pa.large_string()).to_pylist()
        ids = np.array(self._encode(f" {_SEPARATOR} ".join([*texts, ""])), np.uint32)
        separator_ids = self._encode(_SEPARATOR)
        separator_positions = np.flatnonzero(np.isin(ids, separator_ids))
        if len(separator_ids) != 1 or len(separator_positions) != len(texts):
            return self._encode_each(texts)
        offsets = np.append(
            0, separator_positions - np.arange(len(separator_positions))
        )
        return pa.ListArray.from_arrays(offsets, np.delete(ids, separator_positions))

    def _encode_each(self, texts: list[str]) -> pa.ListArray:
        return pa.concat_arrays(
            pa.array([self._encode(text)], self._ids.type) for text in texts
        )

    def _encode(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _tokenize_block(
    encoder: Broadcast, end_id: int, max_tokens: int, block: pa.RecordBatch
) -> Columns:
    ids, offsets = encoder.value.encode(block["text"])
    ids = np.insert(ids, offsets[1:], end_id).astype(TOKEN_TYPE)
    doc_lengths = np.diff(offsets) + 1
    chunk_counts = -(-doc_lengths // max_tokens)
    row_indices = owners(chunk_counts)
    chunk_indices = concat_ranges(np.zeros_like(chunk_counts), chunk_counts)
    chunk_lengths = np.minimum(
        doc_lengths[row_indices] - chunk_indices * max_tokens, max_tokens
    )
    buffers = [
        None,
        pa.py_buffer(lengths_to_offsets(chunk_lengths) * TOKEN_TYPE.itemsize),
        pa.py_buffer(ids),
    ]
    return {
        "doc_id": block["doc_id"].take(row_indices),
        "piece": chunk_indices,
        "start": chunk_indices * max_tokens,
        "length": chunk_lengths,
        "ids": pa.Array.from_buffers(pa.large_binary(), len(chunk_lengths), buffers),
    }
