"""Helpers for nested arrays and expensive column expressions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shipmeter.functions.json_values import allow_duplicate_keys, elements, members


def truncate_nested_array(df: DataFrame, path: str, limit: int) -> DataFrame:
    """Keep the first `limit` elements of the array at a dotted `path` into a JSON string column.

    Only values whose array exceeds the limit are reserialised; the rest are preserved byte for byte.
    """
    allow_duplicate_keys(df.sparkSession)
    column, *fields = path.split(".")
    schema = reduce(
        lambda inner, field: f"struct<`{field}`:{inner}>", fields[::-1], "array<string>"
    )
    nested_array = reduce(Column.getField, fields, F.from_json(column, schema))
    truncated_json = F.to_json(_truncate_at_path(F.parse_json(column), fields, limit))
    exceeds_limit = F.array_size(nested_array) > limit
    return df.withColumn(
        column, F.when(exceeds_limit, truncated_json).otherwise(F.col(column))
    )


def _truncate_at_path(value: Column, fields: list[str], limit: int) -> Column:
    def truncate_child(key: Column, child: Column) -> Column:
        return F.when(
            key == fields[0], _truncate_at_path(child, fields[1:], limit)
        ).otherwise(child)

    if fields:
        return F.to_variant_object(F.transform_values(members(value), truncate_child))
    return F.to_variant_object(F.slice(elements(value), 1, limit))


def with_column_evaluated_once(
    df: DataFrame, output_col: str, expr: Column
) -> DataFrame:
    """Add a column for an expensive expression, such as JSON parsing, evaluating it only once.

    Spark inlines a regular column's expression into every downstream filter, but not a generator's.
    """
    return df.withColumn(output_col, F.explode(F.array(expr)))
