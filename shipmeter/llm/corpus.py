"""Apply vectorized functions to a DataFrame of documents in size-bounded Arrow blocks."""

from __future__ import annotations

import io
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from importlib import resources
from importlib.resources.abc import Traversable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from shipmeter.llm.arrays import run_starts
from shipmeter.session import new_shared_path, write_file

# Bytes of text per block, small enough for the derived arrays to fit in a CPU core's cache.
BLOCK_BYTES = 1 << 20

# Key columns that identify and order documents, even when their ids are null or duplicated.
KEY = ["_id", "_variant"]
KEY_SCHEMA = "_id long, _variant int"
NULL_ID = (1 << 63) - 1

Columns = Mapping[str, object]

_initialized_contexts: weakref.WeakSet = weakref.WeakSet()


class Corpus:
    """A document DataFrame with passthrough columns aliased to avoid name collisions."""

    def __init__(self, documents: DataFrame, text: str = "text") -> None:
        canonical_names = {"doc_id": "doc_id", text: "text"}
        self._names = {
            canonical_names.get(name.lower(), f"_carried_{index}"): name
            for index, name in enumerate(documents.columns)
        }
        self.rows = documents.toDF(*self._names).withColumn(
            "text", F.col("text").cast("string")
        )

    @property
    def keyed(self) -> DataFrame:
        """The rows with the `KEY` columns added."""
        doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID))
        text_hash = F.hash(F.coalesce("text", F.lit("")))
        return self.rows.withColumns({"_id": doc_id, "_variant": text_hash})

    def alias(self, name: str) -> str:
        """Return the internal name that `rows` uses for an original column."""
        return next(
            internal for internal, original in self._names.items() if original == name
        )

    def restore(self, rows: DataFrame) -> DataFrame:
        """Select only the original columns from `rows` and restore their names."""
        return rows.select(*self._names).toDF(*self._names.values())

    def annotate(
        self,
        compute: Callable[[pa.RecordBatch], Columns],
        schema: str,
        rows: DataFrame | None = None,
        block_bytes: int = BLOCK_BYTES,
    ) -> DataFrame:
        """Return the original columns plus the `schema` columns that `compute` derives per block.

        Pass `rows` to override the corpus rows when an operator has joined extra columns to them.
        """
        rows = self.rows if rows is None else rows
        added_schema = StructType.fromDDL(schema)
        arrow_schema = to_arrow_schema(added_schema)
        passthrough = {
            internal: name
            for internal, name in self._names.items()
            if name.lower() not in added_schema.names
        }
        types = [
            field.dataType
            for field in (
                *(rows.schema[internal] for internal in passthrough),
                *added_schema,
            )
        ]
        names = [f"_{index}" for index in range(len(types))]

        def annotate_batches(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for block in blocks(batches, block_bytes):
                results = pa.RecordBatch.from_pydict(compute(block), arrow_schema)
                yield pa.record_batch(
                    [*block.select(list(passthrough)).columns, *results.columns], names
                )

        ship_library_to_executors(rows.sparkSession)
        output_schema = StructType(list(map(StructField, names, types)))
        return rows.mapInArrow(annotate_batches, output_schema).toDF(
            *passthrough.values(), *added_schema.names
        )


def map_partitions(
    rows: DataFrame,
    compute: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each partition's batches. It must yield name-to-column mappings."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in compute(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    ship_library_to_executors(rows.sparkSession)
    return rows.mapInArrow(process_partition, output_schema)


def map_blocks(
    rows: DataFrame,
    compute: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `compute` to each block of `rows`, which must have a `text` column."""
    return map_partitions(
        rows, lambda batches: map(compute, blocks(batches, block_bytes)), schema
    )


def map_groups(
    rows: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply `compute` to each group. The caller must ensure that group sizes are bounded."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    ship_library_to_executors(rows.sparkSession)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: pa.Table.from_pydict(compute(group), arrow_schema), output_schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: list[str],
    compute: Callable[[pa.Table, pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Like `map_groups`, for two DataFrames that may share lineage. Either side can be empty."""
    output_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(output_schema)
    ship_library_to_executors(left.sparkSession)
    left_grouped, right_grouped = (
        df.toDF(*df.columns).groupBy(*keys) for df in (left, right)
    )
    return left_grouped.cogroup(right_grouped).applyInArrow(
        lambda left_table, right_table: pa.Table.from_pydict(
            compute(left_table, right_table), arrow_schema
        ),
        output_schema,
    )


def blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield batch slices with at most `block_bytes` of text each, not counting the last row."""
    for batch in batches:
        sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy().astype(np.int64)
        starts = run_starts((np.cumsum(sizes) - sizes) // block_bytes).tolist()
        for start, end in zip(starts, [*starts[1:], batch.num_rows]):
            yield batch.slice(start, end - start)


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Convert each text to UTF-8 bytes, treating null as empty."""
    return [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]


def as_tuples(lists: pa.ListArray) -> list[list[tuple]]:
    """Convert a list column of numeric structs to lists of tuples, treating null as empty."""
    fields = (
        field.to_numpy(zero_copy_only=False).tolist()
        for field in lists.flatten().flatten()
    )
    entries = list(zip(*fields))
    ends = np.cumsum(lists.value_lengths().fill_null(0).to_numpy()).tolist()
    return [entries[start:end] for start, end in zip([0, *ends], ends)]


def as_columns(rows: Iterable[tuple], *names: str) -> Columns:
    """Transpose rows into a name-to-column mapping."""
    return dict(zip(names, list(zip(*rows)) or [()] * len(names), strict=True))


def document_keys(block: pa.RecordBatch | pa.Table) -> list[tuple[int, int]]:
    """Return the `KEY` tuple of each row."""
    return list(zip(*(block[name].to_numpy().tolist() for name in KEY)))


def ship_library_to_executors(spark: SparkSession) -> None:
    """Ship the library to executors once per application, so they don't need it installed."""
    context = spark.sparkContext
    if context in _initialized_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        _add_sources(archive, resources.files("shipmeter"), "shipmeter")
    path = new_shared_path(spark, "library") + ".zip"
    write_file(spark, path, buffer.getvalue())
    context.addPyFile(path)
    _initialized_contexts.add(context)


def _add_sources(archive: zipfile.ZipFile, directory: Traversable, prefix: str) -> None:
    for entry in directory.iterdir():
        if entry.is_dir():
            _add_sources(archive, entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            archive.writestr(f"{prefix}/{entry.name}", entry.read_bytes())
