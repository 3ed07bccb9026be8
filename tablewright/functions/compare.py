"""Exact comparison of values of any type."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType


def to_comparable(value: Column, data_type: DataType) -> Column:
    """Recursively convert maps to sorted entry arrays, since Spark cannot compare maps."""
    if "map<" not in data_type.simpleString():
        return value
    if isinstance(data_type, MapType):
        normalized_map = F.transform_values(
            value, lambda _, item: to_comparable(item, data_type.valueType)
        )
        return F.sort_array(F.map_entries(normalized_map))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda item: to_comparable(item, data_type.elementType)
        )
    if isinstance(data_type, StructType):
        fields = [
            to_comparable(value[f.name], f.dataType).alias(f.name) for f in data_type
        ]
        return F.when(value.isNotNull(), F.struct(*fields))
    return value


def is_distinct_from(left: Column, right: Column, data_type: DataType) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~to_comparable(left, data_type).eqNullSafe(to_comparable(right, data_type))
