"""Additive schema evolution: fields can be added at any depth, but type changes are rejected."""

from __future__ import annotations

from pyspark.sql.types import ArrayType, DataType, StructField, StructType

from shipmeter.errors import SchemaError


def widen(current: DataType, incoming: DataType, path: str = "") -> DataType:
    """Merge schemas by appending new `incoming` fields to `current`, making all fields nullable."""
    if isinstance(current, StructType) and isinstance(incoming, StructType):
        return _widen_struct(current, incoming, path)
    if isinstance(current, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(widen(current.elementType, incoming.elementType, f"{path}[]"))
    if current != incoming:
        raise SchemaError(
            f"{path} is {current.simpleString()} and cannot become {incoming.simpleString()}"
        )
    return current


def _widen_struct(current: StructType, incoming: StructType, path: str) -> StructType:
    current_types = {field.name: field.dataType for field in current}
    incoming_types = {field.name: field.dataType for field in incoming}
    fields: dict[str, StructField] = {}
    for name, data_type in (current_types | incoming_types).items():
        field_path = f"{path}.{name}" if path else name
        if name.lower() in fields:
            raise SchemaError(f"{field_path} differs from another field only by case")
        fields[name.lower()] = StructField(
            name, widen(current_types.get(name, data_type), data_type, field_path)
        )
    return StructType(list(fields.values()))


def make_nullable(schema: StructType) -> StructType:
    """Return the schema with all fields nullable at every depth, as a Parquet table reports it."""
    return widen(schema, schema)


def require_fields(schema: StructType, required: StructType) -> None:
    """Raise `SchemaError` unless `schema` contains every `required` field with the same type."""
    if widen(schema, required) != make_nullable(schema):
        raise SchemaError(
            f"{schema.simpleString()} lacks fields of {required.simpleString()}"
        )
