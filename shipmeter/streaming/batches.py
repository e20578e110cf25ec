"""Helpers for streaming from files and processing micro-batches."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from shipmeter.errors import LoadError
from shipmeter.session import scratch_folder
from shipmeter.sources.tables import Table

# Maximum input size per micro-batch, exceeded only if a single file is larger.
BATCH_BYTES = 4 << 30

# Number of micro-batches between compactions of a job's appended output.
COMPACTION_INTERVAL = 30


def stream_parquet_files(
    spark: SparkSession, folder: str, schema: StructType, batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Read the Parquet files arriving in `folder` as a stream of size-limited micro-batches."""
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", batch_bytes)
        .parquet(folder)
    )


def run_available(
    df: DataFrame,
    batch_fn: Callable[[DataFrame, int], None],
    table: Table,
    checkpoint_folder: str,
) -> None:
    """Process all available data, calling `batch_fn(batch_df, batch_id)` to update `table`.

    Each batch is staged in the shared scratch folder while `batch_fn` runs, so it can be read
    repeatedly, like any other table in the caller's session.
    """
    spark = df.sparkSession

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > 0 and not table.exists():
            raise LoadError(
                f"{table.name} is gone; start again with a new checkpoint folder"
            )
        with scratch_folder(spark, "batch") as folder:
            batch_df.write.parquet(f"{folder}/rows")
            batch_fn(
                spark.read.schema(batch_df.schema).parquet(f"{folder}/rows"), batch_id
            )

    query = (
        df.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", checkpoint_folder)
        .trigger(availableNow=True)
        .start()
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def collect_distinct_days(df: DataFrame, date_col: Column | str) -> set[date]:
    """Collect the distinct non-null dates in `date_col` to the driver."""
    return {row[0] for row in df.select(date_col).distinct().collect()} - {None}
