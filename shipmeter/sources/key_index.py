"""An LSM-style key index whose insert and lookup costs scale with the batch, not the index size.

Rows are stored in a few sorted runs, each more than twice the size of the next. A run is sorted by
key hash and partitioned into small files, so a key lookup reads one file per run regardless of the
total row count. Within a file, Parquet Bloom filters skip row groups that do not contain the key.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter.operators.joins import SparseLookup
from shipmeter.session import file_exists, empty_dataframe
from shipmeter.sources.tables import Reducer, Table

KEY_HASH = "key_hash"

# Approximate maximum number of rows per file.
FILE_ROWS = 1 << 20

_ROW_GROUPS_PER_FILE = 32
_HASH_BITS = 63

# Threshold for pushing hashes down to the Parquet reader and for opening a run's files by path.
_SMALL_LOOKUP_THRESHOLD = 1000


class Run(NamedTuple):
    """A sorted run, stored in a folder partitioned by the leading `bits` bits of the key hash."""

    folder: str
    rows: int
    bits: int


def key_hash(key: str) -> Column:
    """Return the `KEY_HASH` column, which is required on every index row."""
    return F.shiftrightunsigned(F.xxhash64(key), 64 - _HASH_BITS).alias(KEY_HASH)


class KeyIndex:
    """An index defined by `metadata` stored in `table`. Commit new metadata to persist changes."""

    def __init__(
        self,
        table: Table,
        metadata: Mapping[str, Any] | None,
        schema: StructType | str,
        file_rows: int,
    ) -> None:
        self._table = table
        self._schema = schema
        self._file_rows = file_rows
        self.runs = [Run(*run) for run in metadata["runs"]] if metadata else []

    def find(self, hashes: DataFrame) -> DataFrame:
        """Look up rows by distinct `KEY_HASH` values. `hashes` may be evaluated several times."""
        if not self.runs:
            return self._read([])
        hash_values = {value for (value,) in hashes.take(_SMALL_LOOKUP_THRESHOLD + 1)}
        if len(hash_values) <= _SMALL_LOOKUP_THRESHOLD:
            df = self._read(
                [path for run in self.runs for path in self._paths(run, hash_values)]
            )
            return df.filter(
                f"{KEY_HASH} IN ({', '.join(map(str, hash_values)) or 'NULL'})"
            )
        # One hash per prefix of the largest run is enough to identify the files in every run.
        by_prefix = hashes.groupBy(_hash_prefix(max(run.bits for run in self.runs)))
        hash_values = {value for _, value in by_prefix.agg(F.min(KEY_HASH)).collect()}
        df = self._read(
            [path for run in self.runs for path in self._paths(run, hash_values)]
        )
        return SparseLookup(hashes, [KEY_HASH]).join(df)

    def add(self, df: DataFrame, reducer: Reducer = DataFrame.distinct) -> None:
        """Write `df` as a run, using `reducer` to compact it with smaller or similar-sized runs."""
        row_count, merged_runs = df.count(), []
        if not row_count:
            return
        while self.runs and self.runs[-1].rows <= 2 * row_count:
            merged_runs.append(self.runs.pop())
            row_count += merged_runs[-1].rows
        if merged_runs:
            df = reducer(df.unionByName(self._read([*map(self._path, merged_runs)])))
        run = self._write(df, row_count)
        if merged_runs:
            run = run._replace(rows=self._read([self._path(run)]).count())
        self.runs.append(run)

    def note(self) -> dict[str, Any]:
        """Return the metadata that the table must store to reload the index."""
        return {"runs": self.runs, "folders": [run.folder for run in self.runs]}

    def _write(self, df: DataFrame, max_rows: int) -> Run:
        num_files = math.ceil(max_rows / self._file_rows)
        run = Run(self._table.new_folder(), max_rows, (num_files - 1).bit_length())
        rows_per_group = math.ceil(self._file_rows / _ROW_GROUPS_PER_FILE)
        options = {
            "parquet.block.row.count.limit": rows_per_group,
            f"parquet.enable.dictionary#{KEY_HASH}": False,
            f"parquet.bloom.filter.enabled#{KEY_HASH}": True,
            f"parquet.bloom.filter.expected.ndv#{KEY_HASH}": min(
                rows_per_group, max_rows
            ),
        }
        rebalanced = df.withColumn("prefix", _hash_prefix(run.bits)).hint(
            "rebalance", "prefix"
        )
        writer = rebalanced.sortWithinPartitions("prefix", KEY_HASH).write.options(
            **options
        )
        writer.partitionBy("prefix").parquet(self._path(run))
        return run

    def _path(self, run: Run) -> str:
        return f"{self._table.root}/{run.folder}"

    def _paths(self, run: Run, hashes: set[int]) -> list[str]:
        prefixes = {value >> (_HASH_BITS - run.bits) for value in hashes}
        if len(prefixes) > max(_SMALL_LOOKUP_THRESHOLD, (1 << run.bits) // 2):
            return [self._path(run)]
        paths = (f"{self._path(run)}/prefix={prefix}" for prefix in sorted(prefixes))
        return [path for path in paths if file_exists(self._table.spark, path)]

    def _read(self, paths: list[str]) -> DataFrame:
        if not paths:
            return empty_dataframe(self._table.spark, self._schema)
        return self._table.spark.read.schema(self._schema).parquet(
            *paths, recursiveFileLookup=True
        )


def _hash_prefix(bits: int) -> Column:
    return F.shiftright(KEY_HASH, _HASH_BITS - bits)
