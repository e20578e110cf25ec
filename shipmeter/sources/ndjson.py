"""Newline-delimited JSON: validating and parsing load files, and exporting tables.

Load files are represented as one row per line, with the columns `file_id`, `line_no` and `line`, so
that a large file is split across many tasks. Lines read directly from files have `block` and
`serial` instead of `line_no`. One invalid line causes the entire file to be rejected.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shipmeter.functions import json_values
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.nested import with_column_evaluated_once
from shipmeter.session import shuffle_partitions

_LINES_PER_PART = 1_000_000


def read_load_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the UTF-8 files under `folder` as lines, each with its `file_path`.

    Files in the subfolders `file_id=<number>` or `file_id=<number>.<part>` are parts of one logical
    file with that id, ordered by path. Any other file is treated separately, and its id is the hash
    of its path.
    """
    path = F.col("_metadata.file_path")
    explicit_id = F.regexp_extract(
        path, r"/file_id=(-?\d+)(\.\d+)?/[^/]+$", 1
    ).try_cast("long")
    return spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).select(
        F.coalesce(explicit_id, F.xxhash64(path)).alias("file_id"),
        F.struct(path, "_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("line"),
        path,
    )


def write_load_files(lines: DataFrame, folder: str) -> None:
    """Write numbered lines to a new folder in the layout expected by `read_load_files`."""
    part_number = F.floor(F.col("line_no") / _LINES_PER_PART)
    parts = lines.withColumn(
        "file_id", F.format_string("%d.%013d", "file_id", part_number)
    )
    partitioned = parts.repartition(shuffle_partitions(lines.sparkSession), "file_id")
    writer = (
        partitioned.sortWithinPartitions("file_id", "line_no")
        .select("file_id", "line")
        .write
    )
    # Tasks commit their output directly. Retries are idempotent: same file names and content.
    writer.option("mapreduce.fileoutputcommitter.algorithm.version", 2)
    writer.partitionBy("file_id").text(folder)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add a `value` column with each line's parsed JSON, or null if it is not a JSON object."""
    json_values.allow_duplicate_keys(lines.sparkSession)
    is_object = F.col("line").rlike(r"\A\s*\{")
    value = F.when(is_object, json_values.parse_value(F.col("line")))
    return with_column_evaluated_once(lines, "value", value)


def _is_empty() -> Column:
    return F.col("line").isin("", "\r")


def rejected_files(lines: DataFrame, schema: StructType) -> DataFrame:
    """Return one row per invalid file: its invalid line count, first invalid line and error."""
    value = F.col("value")
    error = F.when(_is_empty(), None).when(value.isNull(), "not a JSON object")
    for field in schema:
        matches_type = json_values.conforms(
            json_values.member(value, field.name), field.dataType
        )
        error = error.when(
            ~matches_type, f"{field.name} is not {field.dataType.simpleString()}"
        )
    validated = with_column_evaluated_once(parse_lines(lines), "problem", error)
    if "line_no" in lines.columns:
        invalid = validated.dropna(subset="problem").withColumn("bad_lines", F.lit(1))
    else:
        invalid = _first_bad_line_per_block(validated)
    detail_cols = (name for name in ("line", "file_path") if name in lines.columns)
    first_error = F.min(F.struct("line_no", "problem", *detail_cols)).alias("first")
    per_file = invalid.groupBy("file_id").agg(
        F.sum("bad_lines").alias("bad_lines"), first_error
    )
    return per_file.select("file_id", "bad_lines", "first.*")


def _first_bad_line_per_block(validated: DataFrame) -> DataFrame:
    """Number only each block's first invalid line, from its offset and earlier block lengths."""
    invalid_line = F.when(
        F.col("problem").isNotNull(), F.struct("serial", "problem", "line")
    )
    blocks = validated.groupBy("file_id", "block").agg(
        F.count("*").alias("length"),
        F.max("serial").alias("last_serial"),
        F.count("problem").alias("bad_lines"),
        F.min(invalid_line).alias("first"),
    )
    last_line_no = F.sum("length").over(Window.partitionBy("file_id").orderBy("block"))
    line_no = (last_line_no - F.col("last_serial") + F.col("first.serial")).alias(
        "line_no"
    )
    numbered = blocks.select(
        "file_id", "bad_lines", line_no, "first.*", "block.file_path"
    )
    return numbered.filter(F.col("bad_lines") > 0)


def exclude_files(lines: DataFrame, rejected: DataFrame) -> DataFrame:
    """Filter out the lines that belong to rejected files."""
    return lookup_join(lines, rejected.select("file_id"), ["file_id"], "left_anti")


def to_typed_rows(lines: DataFrame, schema: StructType, *keep: str) -> DataFrame:
    """Parse validated lines with `schema`. Missing fields are null and unknown ones are ignored."""
    row = json_values.from_json_text(F.col("line"), schema)
    return with_column_evaluated_once(lines.filter(~_is_empty()), "_row", row).select(
        *keep, "_row.*"
    )


def write_ndjson(rows: DataFrame, folder: str) -> None:
    """Export rows to a new folder in the load file format, one compact JSON object per line."""
    rows.select(json_values.to_json_text(F.struct("*"), rows.schema)).write.text(folder)
