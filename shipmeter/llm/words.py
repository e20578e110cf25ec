"""Vectorised tokenisation of text batches, without creating a Python object per word."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from shipmeter.llm.arrays import mix64

WHITE_SPACE = b" \t\n\v\f\r"
_LETTERS = (string.ascii_letters + string.digits).encode() + bytes(range(128, 256))

# Byte class lookup tables. A word is a run of bytes with the same non-zero class.
NON_WHITESPACE_RUNS = bytes(byte not in WHITE_SPACE for byte in range(256))
LETTER_RUNS = bytes(byte in _LETTERS for byte in range(256))
LETTER_OR_SYMBOL_RUNS = bytes(a + b for a, b in zip(NON_WHITESPACE_RUNS, LETTER_RUNS))

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)

# Hashing is vectorised over 8-byte chunks; the few words longer than this are hashed individually.
_LONG_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """A batch of tokenised texts. Text `i` spans word indices `bounds[i]` to `bounds[i + 1]`."""

    data: bytes
    text_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        windows = sliding_uint64(self.data)
        lengths = self.ends - self.starts
        hashes = mix64(windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            chunk = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunk)
            pending = pending[remaining > 8]
        for idx in pending:
            hashes[idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[idx] : self.ends[idx]]
            )
        return hashes + lengths.astype(np.uint64)

    def prefix_hashes(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return indices and `length`-byte prefix hashes of words at least that long (max 8)."""
        idx = np.flatnonzero(self.ends - self.starts >= length)
        return idx, mix64(
            sliding_uint64(self.data)[self.starts[idx]] & _LOW_BYTE_MASKS[length]
        )

    def to_arrow(self) -> pa.LargeBinaryArray:
        """Return the words as an Arrow binary array."""
        offsets = np.append(np.stack([self.starts, self.ends], axis=1), len(self.data))
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(offsets) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))


def split_words(
    texts: pa.Array, classes: bytes = NON_WHITESPACE_RUNS, lower: bool = False
) -> Words:
    """Tokenise `texts` using a byte class lookup table. `lower` lowercases ASCII letters only."""
    data, text_bounds = concat_texts(texts)
    byte_classes = np.frombuffer(data.translate(classes), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
    is_boundary[text_bounds] = True
    boundaries = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(byte_classes[boundaries[:-1]] != 0)
    starts = boundaries[word_runs]
    ends = boundaries[word_runs + 1]
    bounds = np.searchsorted(starts, text_bounds)
    return Words(data.lower() if lower else data, text_bounds, starts, ends, bounds)


def concat_texts(texts: pa.Array | pa.ChunkedArray) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets of their boundaries."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


def sliding_uint64(data: bytes) -> np.ndarray:
    """Return the little-endian uint64 at each byte offset of `data`, zero-padded at the end."""
    return np.ndarray(len(data), "<u8", data + bytes(8), strides=(1,))
