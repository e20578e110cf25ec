"""Helpers for checking which files a job accesses."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import unquote, urlparse

from pyspark.sql import SparkSession


def list_table_files(spark: SparkSession, table: str) -> set[str]:
    """Return the input files for a scan of the table."""
    return set(spark.table(table).inputFiles())


@contextmanager
def unreadable(files: Iterable[str | Path]) -> Iterator[None]:
    """Temporarily corrupt files, preserving size and mtime, so a job fails if it reads one."""
    paths = [Path(unquote(urlparse(str(file)).path)) for file in files]
    assert paths
    contents = [path.read_bytes() for path in paths]
    for path, content in zip(paths, contents):
        _overwrite(path, b"?" * len(content))
    try:
        yield
    finally:
        for path, content in zip(paths, contents):
            _overwrite(path, content)


def bytes_read(spark: SparkSession) -> int:
    """Return the total bytes read so far, according to Hadoop FileSystem statistics."""
    counters = spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics()
    return sum(counter.getBytesRead() for counter in counters)


def _overwrite(path: Path, content: bytes) -> None:
    original_stat = path.stat()
    path.write_bytes(content)
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))
