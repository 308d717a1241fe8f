"""Schema merging and evolution for session files. Fields are matched by name at any depth."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import to_json
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from signalyard.columns import column

TEXT_SUFFIX = "__text"

_NESTED_TYPES = (StructType, ArrayType, MapType)
_TYPE_PROMOTIONS = {
    frozenset([IntegerType(), LongType()]): LongType(),
    frozenset([IntegerType(), FloatType()]): DoubleType(),
    frozenset([IntegerType(), DoubleType()]): DoubleType(),
    frozenset([FloatType(), DoubleType()]): DoubleType(),
}


def united(one: DataType, other: DataType) -> DataType:
    """Merge two types losslessly, widening numeric types and otherwise falling back to string."""
    if isinstance(one, StructType) and isinstance(other, StructType):
        fields = _fields_by_name(one)
        for name, field in _fields_by_name(other).items():
            existing = fields.get(name, field)
            fields[name] = StructField(
                existing.name, united(existing.dataType, field.dataType)
            )
        return StructType(list(fields.values()))
    if isinstance(one, ArrayType) and isinstance(other, ArrayType):
        return ArrayType(united(one.elementType, other.elementType))
    if isinstance(one, MapType) and isinstance(other, MapType):
        return MapType(one.keyType, united(one.valueType, other.valueType))
    return (
        one
        if one == other
        else _TYPE_PROMOTIONS.get(frozenset([one, other]), StringType())
    )


def needs_cast(source: DataType, target: DataType) -> bool:
    """Return whether any shared field differs in type. Missing and extra fields need no cast."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        source_fields = _fields_by_name(source)
        target_fields = _fields_by_name(target)
        return any(
            needs_cast(source_fields[name].dataType, target_fields[name].dataType)
            for name in source_fields.keys() & target_fields
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return needs_cast(source.elementType, target.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return needs_cast(source.valueType, target.valueType)
    return source != target


def is_lossless_cast(target: DataType, source: DataType) -> bool:
    """Return whether `source` casts to `target` without data loss, comparing only shared fields."""
    if isinstance(source, StructType) and isinstance(target, StructType):
        source_fields = _fields_by_name(source)
        target_fields = _fields_by_name(target)
        return all(
            is_lossless_cast(target_fields[name].dataType, source_fields[name].dataType)
            for name in source_fields.keys() & target_fields
        )
    if isinstance(source, ArrayType) and isinstance(target, ArrayType):
        return is_lossless_cast(target.elementType, source.elementType)
    if isinstance(source, MapType) and isinstance(target, MapType):
        return is_lossless_cast(target.valueType, source.valueType)
    return not isinstance(source, _NESTED_TYPES) and united(target, source) == target


def evolve_schema(
    base_schema: StructType, incoming_schemas: list[StructType], is_closed: bool = False
) -> StructType:
    """Evolve `base_schema` to fit the incoming schemas without changing any existing type.

    New fields are added unless `is_closed` is set. If incoming values can't be cast losslessly to
    a field's type, a `<name>__text` fallback column is added to hold them.
    """
    fields = _fields_by_name(base_schema)
    if not is_closed:
        merged_schema = reduce(
            united, sorted(incoming_schemas, key=len, reverse=True), StructType()
        )
        fields = _fields_by_name(
            _add_new_fields(base_schema, merged_schema.toNullable())
        )
    for field in (field for schema in incoming_schemas for field in schema):
        target_field = fields.get(field.name.lower())
        if target_field and not is_lossless_cast(target_field.dataType, field.dataType):
            fallback_name = target_field.name + TEXT_SUFFIX
            fields.setdefault(
                fallback_name.lower(), StructField(fallback_name, StringType())
            )
    return StructType(list(fields.values()))


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast `df` to the schema that `evolve_schema` produced for it."""
    target_fields = _fields_by_name(schema)
    for field in df.schema:
        target_field = target_fields.get(field.name.lower())
        if target_field and not is_lossless_cast(target_field.dataType, field.dataType):
            value = column(field.name)
            text = (
                to_json(value)
                if isinstance(field.dataType, _NESTED_TYPES)
                else value.cast("string")
            )
            df = df.withColumn(target_field.name + TEXT_SUFFIX, text).drop(field.name)
    return df.to(schema)


def _add_new_fields(base: DataType, incoming: DataType) -> DataType:
    """Recursively extend `base` with the fields that exist only in `incoming`."""
    if isinstance(base, StructType) and isinstance(incoming, StructType):
        fields = _fields_by_name(base)
        for name, field in _fields_by_name(incoming).items():
            existing = fields.get(name, field)
            fields[name] = StructField(
                existing.name, _add_new_fields(existing.dataType, field.dataType)
            )
        return StructType(list(fields.values()))
    if isinstance(base, ArrayType) and isinstance(incoming, ArrayType):
        return ArrayType(_add_new_fields(base.elementType, incoming.elementType))
    if isinstance(base, MapType) and isinstance(incoming, MapType):
        return MapType(
            base.keyType, _add_new_fields(base.valueType, incoming.valueType)
        )
    return base


def _fields_by_name(struct_type: StructType) -> dict[str, StructField]:
    return {field.name.lower(): field for field in struct_type}
