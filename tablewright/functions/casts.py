"""Lossless casts that raise an error instead of silently losing data."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
    VarcharType,
)

from tablewright.functions.types import get_declared_type, is_same_type
from tablewright.names import column

# Within a type family, a cast is lossless if a round trip returns the original value.
_TYPE_FAMILIES = (
    (NumericType, BooleanType),
    (DateType, TimestampType, TimestampNTZType),
)
# Strings can carry more precision than these types, so compare in a wider type to detect loss.
_HIGHER_PRECISION_TYPES = {DecimalType: "double", DateType: "timestamp_ntz"}


def cast_lossless(source: StructField, target: StructField) -> Column:
    """Cast a column, failing the job if a value would become null, be rounded or be truncated.

    Nested fields are matched by name, whereas a plain cast matches them by position.
    """
    source_column = column(source.name)
    if source == target:
        return source_column
    target_type = get_declared_type(target)
    message = f"a value of {source.name} does not fit {target_type.simpleString()}: "
    error = F.raise_error(F.concat(F.lit(message), source_column.cast("string")))
    value = _convert(source_column, source.dataType, target.dataType, error)
    if isinstance(target_type, VarcharType) and target_type != get_declared_type(
        source
    ):
        value = F.when(F.length(value) > target_type.length, error).otherwise(value)
    return value.alias(target.name, metadata=target.metadata)


def _convert(
    value: Column, source: DataType, target: DataType, error: Column
) -> Column:
    if is_same_type(source, target):
        return value
    match source, target:
        case StructType(), StructType():
            fields = [_convert_field(value, source, field, error) for field in target]
            return F.when(value.isNotNull(), F.struct(*fields))
        case ArrayType(elementType=from_type), ArrayType(elementType=to_type):
            return F.transform(
                value, lambda item: _convert(item, from_type, to_type, error)
            )
        case MapType(), MapType():
            from_type = _map_entries_type(source)
            to_type = _map_entries_type(target)
            return F.map_from_entries(
                _convert(F.map_entries(value), from_type, to_type, error)
            )
    converted = value.try_cast(target)
    is_lossy = value.isNotNull() & converted.isNull()
    if any(
        isinstance(source, family) and isinstance(target, family)
        for family in _TYPE_FAMILIES
    ):
        is_lossy |= ~converted.try_cast(source).eqNullSafe(value)
    elif isinstance(source, StringType) and (
        wider_type := _HIGHER_PRECISION_TYPES.get(type(target))
    ):
        is_lossy |= value.try_cast(wider_type) != converted.cast(wider_type)
    return F.when(is_lossy, error).otherwise(converted)


def _convert_field(
    value: Column, source: StructType, target_field: StructField, error: Column
) -> Column:
    for source_field in source:
        if source_field.name.lower() == target_field.name.lower():
            converted = _convert(
                value[source_field.name],
                source_field.dataType,
                target_field.dataType,
                error,
            )
            return converted.alias(target_field.name)
    return F.lit(None).cast(target_field.dataType).alias(target_field.name)


def _map_entries_type(map_type: MapType) -> ArrayType:
    return ArrayType(
        StructType().add("key", map_type.keyType).add("value", map_type.valueType)
    )
