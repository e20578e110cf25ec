"""Strict JSON parsing and type validation.

By default, Spark ignores any text after the first JSON value and coerces any value to a string on
request. A loader has to detect both. To detect trailing text, the input is wrapped in an array with
a sentinel (the hash of the text) appended: the sentinel is the second element only if the text was
exactly one value. To detect type mismatches, values are parsed as variants.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from shipmeter.errors import SchemaError
from shipmeter.functions.instants import format_instant, parse_instant, parse_moment

STRICT_SYNTAX = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Maps the type name reported for a JSON scalar to its Spark data type.
SCALAR_TYPES = {
    "boolean": BooleanType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "timestamp": TimestampType(),
    "string": StringType(),
}


def sentinel_for(text: Column) -> Column:
    """Return a numeric hash string that is very unlikely to occur in `text`."""
    return F.xxhash64(text).cast("string")


def _wrap_with_sentinel(text: Column) -> Column:
    return F.concat(F.lit("["), text, F.lit(","), sentinel_for(text), F.lit("]"))


def is_well_formed(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value. The result is never null."""
    parts = F.from_json(_wrap_with_sentinel(text), "array<string>", STRICT_SYNTAX)
    return F.get(parts, 1).eqNullSafe(sentinel_for(text))


def allow_duplicate_keys(spark: SparkSession) -> None:
    """Configure variant parsing to keep the last value of a duplicate key, like other readers.

    An object with duplicate keys is well-formed JSON; only the variant parser rejects it by
    default.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def parse_value(text: Column) -> Column:
    """Parse `text` as a variant, returning null unless it is exactly one JSON value.

    See `allow_duplicate_keys` for objects with duplicate keys.
    """

    def unwrap(parts: Column) -> Column:
        sentinel_matches = F.try_variant_get(parts, "$[1]", "string") == sentinel_for(
            text
        )
        return F.when(sentinel_matches, F.try_variant_get(parts, "$[0]", "variant"))

    return _evaluate_once(F.try_parse_json(_wrap_with_sentinel(text)), unwrap)


def _evaluate_once(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` once no matter how often `func` references it."""
    return F.get(F.transform(F.array(expr), func), 0)


def members(value: Column) -> Column:
    """Return the members of a JSON object as a map, or null for any other value."""
    return F.try_variant_get(value, "$", "map<string,variant>")


def elements(value: Column) -> Column:
    """Return the elements of a JSON array, or null for any other value."""
    return F.try_variant_get(value, "$", "array<variant>")


def member(value: Column, name: str) -> Column:
    """Look up a member of a JSON object by its exact name."""
    if name.isidentifier():
        return F.try_variant_get(value, f"$.{name}", "variant")
    return members(value)[name]


def stored_type(value: Column) -> Column:
    """Return a JSON value's Spark type name, e.g. `OBJECT<...>`, or `VOID` if null or missing."""
    return F.coalesce(F.schema_of_variant(value), F.lit("VOID"))


def scalar_type(value: Column, variant_type: Column) -> Column:
    """Return the `SCALAR_TYPES` key for a value and its `stored_type`, or null for non-scalars."""
    is_timestamp = parse_instant(value.try_cast("string")).isNotNull()
    return (
        F.when(
            variant_type == "STRING",
            F.when(is_timestamp, "timestamp").otherwise("string"),
        )
        .when(variant_type == "BIGINT", "bigint")
        .when(variant_type == "BOOLEAN", "boolean")
        .when((variant_type == "DOUBLE") | variant_type.startswith("DECIMAL"), "double")
    )


def conforms(value: Column, data_type: DataType) -> Column:
    """Check recursively that a JSON value is null, missing or of type `data_type`.

    Fields that are not in the schema are ignored.
    """
    is_null = stored_type(value) == "VOID"

    def is_null_or_type(*type_names: str) -> Column:
        return stored_type(value).rlike(f"^(VOID|{'|'.join(type_names)})")

    match data_type:
        case StructType():
            field_checks = (
                conforms(member(value, field.name), field.dataType)
                for field in data_type
            )
            return reduce(and_, field_checks, is_null_or_type("OBJECT"))
        case ArrayType():
            all_conform = F.forall(
                elements(value), lambda item: conforms(item, data_type.elementType)
            )
            return F.coalesce(all_conform, is_null)
        case StringType() | LongType() | BooleanType():
            return is_null_or_type(data_type.simpleString().upper())
        case DoubleType():
            return is_null_or_type("BIGINT", "DECIMAL", "DOUBLE")
        case TimestampType():
            is_timestamp = _evaluate_once(
                value.try_cast("string"), parse_moment
            ).isNotNull()
            return is_null | ((stored_type(value) == "STRING") & is_timestamp)
    raise SchemaError(
        f"JSON cannot be loaded into a column of type {data_type.simpleString()}"
    )


def from_json_text(text: Column, schema: StructType) -> Column:
    """Parse a JSON object that `conforms` to `schema` into a struct. Missing fields are null."""
    parsed = F.from_json(text, _timestamps_as_strings(schema))
    return _evaluate_once(
        parsed, lambda value: _map_timestamps(value, schema, parse_moment)
    )


def to_json_text(value: Column, schema: StructType) -> Column:
    """Serialize a struct as compact JSON with explicit nulls and UTC timestamps."""
    return F.to_json(
        _map_timestamps(value, schema, format_instant), {"ignoreNullFields": "false"}
    )


def _timestamps_as_strings(data_type: DataType) -> DataType:
    match data_type:
        case StructType():
            return StructType(
                [
                    StructField(f.name, _timestamps_as_strings(f.dataType))
                    for f in data_type
                ]
            )
        case ArrayType():
            return ArrayType(_timestamps_as_strings(data_type.elementType))
        case TimestampType():
            return StringType()
    return data_type


def _map_timestamps(
    value: Column, data_type: DataType, func: Callable[[Column], Column]
) -> Column:
    """Apply `func` to every part of `value` that `data_type` declares as a timestamp."""
    if _timestamps_as_strings(data_type) == data_type:
        return value
    match data_type:
        case StructType():
            fields = (
                _map_timestamps(value[f.name], f.dataType, func).alias(f.name)
                for f in data_type
            )
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType():
            return F.transform(
                value, lambda item: _map_timestamps(item, data_type.elementType, func)
            )
        case TimestampType():
            return func(value)
    return value
