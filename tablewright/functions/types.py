"""Helpers for portable type names and ``VARCHAR`` columns."""

from pyspark.sql import Column
from pyspark.sql.types import DataType, StringType, StructField, VarcharType

from tablewright.names import column

# Maps warehouse-agnostic type names to their Spark SQL equivalents.
PORTABLE_TYPES = {
    "string": "string",
    "text": "string",
    "int": "int",
    "integer": "int",
    "bigint": "bigint",
    "float": "double",
    "numeric": "decimal(28,6)",
    "boolean": "boolean",
    "bit": "boolean",
    "timestamp": "timestamp_ntz",
    "datetime": "timestamp_ntz",
}

# Spark reads a VARCHAR(n) column as a string and stores the declared type under this metadata key.
_CHAR_VARCHAR_METADATA_KEY = "__CHAR_VARCHAR_TYPE_STRING"


def spark_type(name: str) -> str:
    """Map a portable type name to its Spark type. Other names are returned unchanged."""
    return PORTABLE_TYPES.get(name.strip().lower(), name)


def cast_as(value: str | Column, type_name: str) -> Column:
    return column(value).cast(spark_type(type_name))


def safe_cast(value: str | Column, type_name: str) -> Column:
    """Like ``cast_as``, but return null if the cast fails."""
    return column(value).try_cast(spark_type(type_name))


def as_varchar(name: str, width: int) -> Column:
    """Annotate a string column so it is declared as ``VARCHAR(width)`` when written to a table."""
    return column(name).alias(
        name, metadata={_CHAR_VARCHAR_METADATA_KEY: f"varchar({width:d})"}
    )


def get_declared_type(field: StructField) -> DataType:
    """Return the field's type as declared in its table, including any ``VARCHAR`` length."""
    type_string = field.metadata.get(_CHAR_VARCHAR_METADATA_KEY, "")
    if isinstance(field.dataType, StringType) and type_string.startswith("varchar("):
        return VarcharType(int(type_string.removeprefix("varchar(").removesuffix(")")))
    return field.dataType


def with_type(field: StructField, data_type: DataType) -> StructField:
    """Return a nullable copy of the field with the given declared type."""
    metadata = {
        key: value
        for key, value in field.metadata.items()
        if key != _CHAR_VARCHAR_METADATA_KEY
    }
    if isinstance(data_type, VarcharType):
        metadata[_CHAR_VARCHAR_METADATA_KEY] = data_type.simpleString()
        data_type = StringType()
    return StructField(field.name, data_type, True, metadata)


def is_same_type(left: DataType, right: DataType) -> bool:
    """Return whether two types match, ignoring nullability and the case of nested field names."""
    return left.simpleString().lower() == right.simpleString().lower()
