"""Arrays and a priority queue that spill to local disk when they exceed a task's memory budget.

Spill files are written to the executor's Spark local directories. They are anonymous temporary
files that are removed when the process exits, so nothing outside the task depends on them.
"""

from __future__ import annotations

import heapq
import math
import os
import tempfile
from collections import defaultdict, deque
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import IO, NamedTuple

import numpy as np

from shipmeter.llm.arrays import run_starts

# Pool bands if a block would otherwise be split into chunks of fewer than this many tuples.
_CHUNK_TUPLES = 64


def zeros(length: int, dtype: np.dtype, memory_bytes: int) -> np.ndarray:
    """Return a zero-filled array, memory-mapped to a file if it exceeds `memory_bytes`."""
    if length * np.dtype(dtype).itemsize <= memory_bytes:
        return np.zeros(length, dtype)
    with tempfile.TemporaryFile(dir=_get_spill_dir()) as file:
        return np.memmap(file, dtype, "w+", shape=length).view(np.ndarray)


class SpillBuffer:
    """An append-only byte buffer that spills to disk once it exceeds `memory_bytes`."""

    def __init__(self, memory_bytes: int) -> None:
        self._memory_bytes = memory_bytes
        self._file = tempfile.SpooledTemporaryFile(memory_bytes, dir=_get_spill_dir())

    def append(self, content: bytes) -> tuple[int, int]:
        """Append `content` and return its start and end offsets."""
        start = self._file.tell()
        return start, start + self._file.write(content)

    def finish(self) -> np.ndarray:
        """Return the contents as a read-only array and close the buffer to further appends."""
        with self._file as file:
            size = file.tell()
            file.flush()
            file.seek(0)
            if size <= self._memory_bytes:
                return np.frombuffer(file.read(), np.uint8)
            return np.memmap(file, np.uint8, "r", shape=size).view(np.ndarray)


class _Segment(NamedTuple):
    """Spilled tuples. Each field is stored as offsets from its minimum, in the smallest dtype."""

    offset: int
    count: int
    least: np.ndarray
    spread: np.ndarray


class SpillQueue:
    """A spillable priority queue of tuples, stored as array columns with the priority in row 0.

    Priorities are bucketed into bands by `edges`. The lowest band is popped first, and equal
    priorities are returned in FIFO order. When the buffers exceed `memory_bytes`, they are all
    appended to a spill file, in separate segments per band.

    Too many bands would produce a huge number of tiny segments. In that case, later bands are
    grouped into pools of about sqrt(band count), and a pool is split when it becomes the lowest.
    """

    def __init__(
        self, edges: np.ndarray, dtype: np.dtype, memory_bytes: int, block_size: int
    ) -> None:
        self._edges, self._dtype = edges, dtype
        self._memory_bytes = memory_bytes
        self._block = block_size
        self._bands: list[int] = []
        self._held: dict[int, deque[np.ndarray]] = {}
        self._held_bytes = 0
        self._segments: dict[int, deque[_Segment]] = defaultdict(deque)
        self._file: IO[bytes] | None = None
        self._pool = math.isqrt(len(edges))
        self._pooled_from = 0 if len(edges) * _CHUNK_TUPLES > block_size else len(edges)

    def __bool__(self) -> bool:
        return bool(self._bands)

    def next_limit(self) -> float:
        """Return the exclusive upper bound on the priorities in the next `pop`."""
        return self._edges[self._lowest() + 1] if self._bands else math.inf

    def push(self, tuples: np.ndarray) -> None:
        """Enqueue at most one block of tuples, which must be sorted by priority."""
        starts = run_starts(tuples[0])
        bands = np.searchsorted(self._edges, tuples[0, starts], "right") - 1
        bands -= np.where(bands < self._pooled_from, 0, bands % self._pool)
        band_starts = run_starts(bands)
        bands = bands[band_starts].tolist()
        starts = starts[band_starts].tolist()
        for band, start, end in zip(bands, starts, [*starts[1:], None]):
            if band not in self._held:
                self._held[band] = deque()
                heapq.heappush(self._bands, band)
            self._held[band].append(tuples[:, start:end].astype(self._dtype))
            self._held_bytes += self._held[band][-1].nbytes
        if self._held_bytes > self._memory_bytes:
            self._spill()

    def pop(self) -> tuple[int, np.ndarray]:
        """Return the lowest band and dequeue its oldest tuples: at least a block, or all if fewer."""
        band, chunks, count = self._lowest(), [], 0
        segments = self._segments[band]
        buffer = self._held[band]
        while count < self._block and (segments or buffer):
            chunks.append(
                self._read(segments.popleft()) if segments else self._release(buffer)
            )
            count += chunks[-1].shape[1]
        if not segments and not buffer:
            del self._held[heapq.heappop(self._bands)], self._segments[band]
        return band, _concat_chunks(chunks)

    def close(self) -> None:
        """Close the spill file to free its disk space."""
        if self._file:
            self._file.close()

    def _lowest(self) -> int:
        """Return the lowest band, first splitting its pool into individual bands if needed."""
        if self._bands[0] >= self._pooled_from:
            pool = heapq.heappop(self._bands)
            self._pooled_from = pool + self._pool
            segments = self._segments.pop(pool, ())
            buffer = self._held.pop(pool)
            self._held_bytes -= sum(chunk.nbytes for chunk in buffer)
            for tuples in _batch_chunks(
                chain(map(self._read, segments), buffer), self._block
            ):
                self.push(tuples[:, np.argsort(tuples[0], kind="stable")])
        return self._bands[0]

    def _release(self, buffer: deque[np.ndarray]) -> np.ndarray:
        """Dequeue about one block of the oldest tuples from a band's in-memory buffer."""
        chunks, count = [], 0
        while buffer and count < self._block:
            chunks.append(buffer.popleft())
            count += chunks[-1].shape[1]
        batch = _concat_chunks(chunks)
        self._held_bytes -= batch.nbytes
        return batch

    def _spill(self) -> None:
        self._file = self._file or tempfile.TemporaryFile(dir=_get_spill_dir())
        for band, buffer in self._held.items():
            while buffer:
                self._segments[band].append(self._write(self._release(buffer)))

    def _write(self, tuples: np.ndarray) -> _Segment:
        offset = self._file.seek(0, os.SEEK_END)
        segment = _Segment(
            offset, tuples.shape[1], tuples.min(axis=1), np.ptp(tuples, axis=1)
        )
        for values, min_value, value_range in zip(
            tuples, segment.least, segment.spread
        ):
            if value_range:
                self._file.write(
                    (values - min_value).astype(np.min_scalar_type(value_range))
                )
        return segment

    def _read(self, segment: _Segment) -> np.ndarray:
        tuples = np.repeat(segment.least[:, None], segment.count, axis=1)
        self._file.seek(segment.offset)
        for values, value_range in zip(tuples, segment.spread):
            if value_range:
                encoded = np.empty(segment.count, np.min_scalar_type(value_range))
                self._file.readinto(encoded)
                values += encoded.astype(self._dtype)
        return tuples


def _get_spill_dir() -> str | None:
    """Pick a Spark local directory by PID to spread workers across the executor's disks."""
    local_dirs = os.environ.get("SPARK_LOCAL_DIRS", "").split(",")
    return local_dirs[os.getpid() % len(local_dirs)] or None


def _batch_chunks(
    chunks: Iterable[np.ndarray], block_size: int
) -> Iterator[np.ndarray]:
    batch, count = [], 0
    for chunk in chunks:
        batch.append(chunk)
        count += chunk.shape[1]
        if count >= block_size:
            yield _concat_chunks(batch)
            batch, count = [], 0
    if batch:
        yield _concat_chunks(batch)


def _concat_chunks(chunks: list[np.ndarray]) -> np.ndarray:
    return chunks[0] if len(chunks) == 1 else np.concatenate(chunks, axis=1)
