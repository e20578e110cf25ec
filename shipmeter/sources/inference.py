"""Schema inference for load files, including nested fields at any depth.

A field's type is the common type of all its values. A mix of integers and fractional numbers widens
to `double`. Nulls are ignored. An empty array or object determines only the container type, so a
field that never holds a value is omitted.
"""

from __future__ import annotations

from collections import defaultdict
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from shipmeter.errors import SchemaError
from shipmeter.functions import json_values
from shipmeter.operators.joins import lookup_join
from shipmeter.operators.versions import union_all
from shipmeter.session import checkpoint
from shipmeter.sources.evolution import widen
from shipmeter.sources.ndjson import parse_lines

_LEVELS_PER_PASS = 2
_TYPE_BITS = {name: 1 << index for index, name in enumerate(json_values.SCALAR_TYPES)}
_EMPTY_OBJECT = "OBJECT<>"

# Matches the end of a key with a dot, bracket or escape, whose formatted path may not be unique.
_AMBIGUOUS_KEY_PATTERN = r'([.\[]|\\.)[^".\[\\]*+"\s*:'


def infer_file_fields(lines: DataFrame) -> DataFrame:
    """Return each file's leaf fields with type, line count and whether they first appear there.

    Paths look like `author.login` and `labelNames[]`. Incompatible types fall back to `string`.
    """
    segments = F.transform(
        "steps", lambda k: F.coalesce(F.concat(F.lit("."), k), F.lit("[]"))
    )
    path = F.substr(F.array_join(segments, ""), F.lit(2))
    line_count = F.sum(F.when(F.col("line_no").isNull(), F.col("values")).otherwise(1))
    fields = checkpoint(
        _compute_leaf_stats(lines)
        .filter(F.col("values") > 0)
        .groupBy("file_id", path.alias("path"), "line_no")
        .agg(F.bit_or("types").alias("types"), F.sum("values").alias("values"))
        .groupBy("file_id", "path")
        .agg(F.bit_or("types").alias("types"), line_count.alias("line_count"))
    )
    first_seen = fields.groupBy("path").agg(F.min("file_id").alias("first_file"))
    return lookup_join(fields, first_seen, ["path"]).select(
        "file_id",
        "path",
        F.coalesce(_common_type(F.col("types")), F.lit("string")).alias("field_type"),
        "line_count",
        (F.col("file_id") == F.col("first_file")).alias("is_new"),
    )


def discover_schema(lines: DataFrame, base_schema: StructType) -> StructType:
    """Return `base_schema` extended with every field that has a value in at least one line.

    New fields are sorted by name, so the result does not depend on file order. Raises
    `SchemaError` if a new field has values of incompatible types.
    """
    root = _Field()
    leaf_stats = (
        _compute_leaf_stats(lines)
        .groupBy("steps")
        .agg(F.bit_or("types"), F.bool_or("empty_object"))
    )
    for segments, type_mask, has_empty_object in leaf_stats.collect():
        node = root
        for segment in segments:
            node = node.children[segment]
        node.types, node.empty_object = type_mask or 0, has_empty_object
    return widen(base_schema, root.data_type(base_schema, "") or base_schema)


@dataclass
class _Field:
    """The types observed at one path in the schema tree. The `None` child holds array elements."""

    types: int = 0
    empty_object: bool = False
    children: dict[str | None, _Field] = field(
        default_factory=lambda: defaultdict(_Field)
    )

    def data_type(self, existing: DataType | None, path: str) -> DataType | None:
        """Infer the type of the new fields at this path; return None if none has a value."""
        if existing is not None and not isinstance(existing, StructType | ArrayType):
            return None
        type_names = {name for name, bit in _TYPE_BITS.items() if self.types & bit}
        type_names -= {"bigint"} if "double" in type_names else set()
        type_names |= {
            "list" if segment is None else "object" for segment in self.children
        }
        type_names |= {"object"} if self.empty_object else set()
        if len(type_names) > 1:
            raise SchemaError(
                f"the new field {path[1:]} holds {' and '.join(sorted(type_names))} values"
            )

        if type_names == {"list"}:
            element = self.children[None].data_type(
                existing and existing.elementType, f"{path}[]"
            )
            return element and ArrayType(element)
        if type_names == {"object"}:
            declared = {member.name: member.dataType for member in existing or ()}
            inferred = (
                (
                    name,
                    self.children[name].data_type(declared.get(name), f"{path}.{name}"),
                )
                for name in sorted(self.children)
            )
            return (
                StructType(
                    [StructField(name, dtype) for name, dtype in inferred if dtype]
                )
                or None
            )
        return json_values.SCALAR_TYPES[type_names.pop()] if type_names else None


def _compute_leaf_stats(lines: DataFrame) -> DataFrame:
    """Compute the `types` bitmask, `values` count and `empty_object` flag per file and leaf.

    `steps` holds a leaf's path segments: object keys, or null for an array element. If a line may
    have several values under one path, they are grouped by `line_no`, which is otherwise null. Each
    pass flattens a few levels, and the next processes only the values that are still nested.
    """
    parsed = parse_lines(lines.filter(F.col("line").rlike(r'\A\s*\{\s*"')))
    values = parsed.filter(F.col("value").isNotNull()).select(
        "file_id",
        F.col("line_no" if "line_no" in lines.columns else "serial").alias("line_no"),
        F.array().cast("array<string>").alias("steps"),
        "value",
        F.lit("OBJECT").alias("stored"),
        F.col("line").rlike(_AMBIGUOUS_KEY_PATTERN).alias("may_repeat"),
    )
    pass_stats = []
    while True:
        for _ in range(_LEVELS_PER_PASS):
            values = _explode_children(values)
        pass_stats.append(checkpoint(_aggregate_type_stats(values)))
        if pass_stats[-1].filter("nested").isEmpty():
            return union_all(*(stats.filter("NOT nested") for stats in pass_stats))
        values = checkpoint(values.filter(_is_object() | _is_list()))


def _is_object() -> Column:
    """Return whether the value is a non-empty object. Empty objects are treated as leaves."""
    return F.col("stored").startswith("OBJECT") & (F.col("stored") != _EMPTY_OBJECT)


def _is_list() -> Column:
    return F.col("stored").startswith("ARRAY")


def _explode_children(values: DataFrame) -> DataFrame:
    """Explode objects and arrays by one level. Empty arrays yield a null; leaves are unchanged."""
    value = F.col("value")
    members = F.explode_outer(F.when(_is_object(), json_values.members(value)))
    elements = F.explode_outer(F.when(_is_list(), json_values.elements(value)))
    child = F.coalesce("member", "element")
    updates = {
        "steps": F.concat("steps", F.array("key")),
        "value": child,
        "stored": json_values.stored_type(child),
        "may_repeat": F.col("may_repeat") | _is_list(),
    }
    is_nested = _is_object() | _is_list()
    columns = (
        F.when(is_nested, expr).otherwise(F.col(c)).alias(c)
        for c, expr in updates.items()
    )
    return (
        values.select("*", members.alias("key", "member"))
        .withColumn("element", elements)
        .select("file_id", "line_no", *columns)
    )


def _aggregate_type_stats(values: DataFrame) -> DataFrame:
    type_name = json_values.scalar_type(F.col("value"), F.col("stored"))
    bit = F.map_from_arrays(F.lit(list(_TYPE_BITS)), F.lit(list(_TYPE_BITS.values())))[
        type_name
    ]
    line_no = F.when(F.col("may_repeat"), F.col("line_no")).alias("line_no")
    return (
        values.withColumn("bit", bit)
        .groupBy(
            "file_id", "steps", line_no, (_is_object() | _is_list()).alias("nested")
        )
        .agg(
            F.bit_or("bit").alias("types"),
            F.count("bit").alias("values"),
            F.bool_or(F.col("stored") == _EMPTY_OBJECT).alias("empty_object"),
        )
    )


def _common_type(type_mask: Column) -> Column:
    """Return the common type name for a type bitmask, or null if there is none."""
    type_name = F.when(
        type_mask == _TYPE_BITS["bigint"] + _TYPE_BITS["double"], "double"
    )
    for name, bit in _TYPE_BITS.items():
        type_name = type_name.when(type_mask == bit, name)
    return type_name
