"""Strict value parsing and type inference for CSV columns.

Spark's casts are lenient: they trim spaces and accept ``1`` as a boolean or ``2018`` as a date.
Each type here therefore has a pattern that the whole string must match before it is cast.
"""

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.functions.types import spark_type
from tablewright.names import Names, columns

# The minimum length reported for a string column, in UTF-8 bytes.
MIN_TEXT_LENGTH = 65535

_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"
_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_EXTENDED_DATE_PATTERN = r"[-+]?[0-9]{4,7}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


@dataclass(frozen=True)
class TextType:
    """A Spark type and the regular expression that its values match when written as text."""

    name: str
    spark_type: str
    pattern: str | None = None
    most_characters: int | None = None

    def matches(self, text: Column) -> Column:
        return text.rlike(rf"\A(?:{self.pattern})\z")

    def parse(self, text: Column) -> Column:
        """Parse the text, returning null if it is malformed, out of range or too long."""
        if self.most_characters is not None:
            return F.when(F.length(text) <= self.most_characters, text)
        if self.pattern is None:
            return text
        value = text.try_cast(self.spark_type)
        is_valid = self.matches(text)
        if self.spark_type == "double":
            is_valid &= (F.abs(value) != float("inf")) | text.endswith("Infinity")
        return F.when(is_valid, value)


STRING = TextType("string", "string")
BOOLEAN = TextType("boolean", "boolean", "(?i:true|false)")
BIT = TextType("bit", "boolean", "[01]")
INT = TextType("int", "int", _INTEGER_PATTERN)
BIGINT = TextType("bigint", "bigint", _INTEGER_PATTERN)
PLAIN_DOUBLE = TextType("double", "double", _DECIMAL_PATTERN)
PLAIN_DATE = TextType("date", "date", _DATE_PATTERN)
PLAIN_TIMESTAMP = TextType(
    "timestamp", "timestamp_ntz", f"{_DATE_PATTERN} {_TIME_PATTERN}"
)
DATE_OR_TIMESTAMP = TextType(
    "timestamp", "timestamp_ntz", f"{_DATE_PATTERN}(?: {_TIME_PATTERN})?"
)

# Inference picks the first of these types that is compatible with every value in the column.
INFERENCE_ORDER = (BOOLEAN, INT, BIGINT, PLAIN_DOUBLE, PLAIN_DATE, DATE_OR_TIMESTAMP)
_TYPE_BITS = {candidate: 1 << index for index, candidate in enumerate(INFERENCE_ORDER)}

# An explicitly declared type accepts every format that Spark writes for that type.
_DECLARED_PATTERNS = {
    "string": None,
    "boolean": BOOLEAN.pattern,
    "tinyint": _INTEGER_PATTERN,
    "smallint": _INTEGER_PATTERN,
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "decimal": _DECIMAL_PATTERN,
    "double": rf"{_DECIMAL_PATTERN}(?:[eE][-+]?[0-9]+)?|NaN|-?Infinity",
    "date": _EXTENDED_DATE_PATTERN,
    "timestamp_ntz": rf"{_EXTENDED_DATE_PATTERN}(?:[ T]{_TIME_PATTERN}(?:\.[0-9]{{1,6}})?)?",
}


def text_type(declared: str | TextType) -> TextType:
    """Resolve a portable or Spark type name to a ``TextType``. ``bit`` is a 1/0 boolean."""
    if isinstance(declared, TextType):
        return declared
    if declared.lower() == BIT.name:
        return BIT
    target_type = spark_type(declared).lower()
    if varchar_match := re.fullmatch(
        r"\s*varchar\s*\(\s*([0-9]+)\s*\)\s*", target_type
    ):
        return TextType(declared, "string", most_characters=int(varchar_match[1]))
    base_type = re.sub(r"\(.*", "", target_type)
    if base_type not in _DECLARED_PATTERNS:
        raise ConfigError(f"a CSV column cannot have the type {declared!r}")
    return TextType(declared, target_type, _DECLARED_PATTERNS[base_type])


def inferred_text_type(name: str) -> TextType:
    """Return the ``TextType`` for an ``inferred_type`` value produced by ``infer_types``."""
    return next(
        (candidate for candidate in INFERENCE_ORDER if candidate.name == name), STRING
    )


def infer_types(values_df: DataFrame, column_key: Names) -> DataFrame:
    """Infer a type for each ``column_key`` from all strings in ``value``, in one aggregation.

    Returns inferred_type, value_count and, for strings, text_length. Each value maps to a bitmask
    of compatible types, and each column's masks are combined with a bitwise AND.
    """
    value = F.col("value")
    stats_df = values_df.groupBy(columns(column_key)).agg(
        F.bit_and(_compatible_types_mask(value)).alias("_fitting"),
        F.count(value).alias("value_count"),
        F.max(F.octet_length(value)).alias("_longest"),
    )
    mask = F.col("_fitting")
    inferred_type = F.coalesce(
        *[
            F.when(mask.bitwiseAND(bit) != 0, candidate.name)
            for candidate, bit in _TYPE_BITS.items()
        ]
    )
    text_length = F.when(
        inferred_type.isNull(), F.greatest("_longest", F.lit(MIN_TEXT_LENGTH))
    )
    return stats_df.select(
        *columns(column_key),
        F.coalesce(inferred_type, F.lit(STRING.name)).alias("inferred_type"),
        "value_count",
        text_length.alias("text_length"),
    )


def _compatible_types_mask(value: Column) -> Column:
    """Return a bitmask of compatible types. Cheap checks run first to avoid slow failing casts."""

    def to_mask(*candidates: TextType) -> int:
        return sum(_TYPE_BITS[candidate] for candidate in candidates)

    as_bigint = value.try_cast("bigint")
    integer_mask = (
        F.when(
            as_bigint.between(-(2**31), 2**31 - 1), to_mask(INT, BIGINT, PLAIN_DOUBLE)
        )
        .when(as_bigint.isNotNull(), to_mask(BIGINT, PLAIN_DOUBLE))
        .otherwise(to_mask(PLAIN_DOUBLE))
    )
    # Digits sort between "-" and ":" in ASCII.
    has_numeric_prefix = value.between("-", ":")
    return (
        F.when(value.isNull(), None)
        .when(
            ~has_numeric_prefix,
            F.when(BOOLEAN.matches(value), to_mask(BOOLEAN)).otherwise(0),
        )
        .when(BIGINT.matches(value), integer_mask)
        .when(PLAIN_DOUBLE.matches(value), to_mask(PLAIN_DOUBLE))
        .when(
            PLAIN_DATE.parse(value).isNotNull(), to_mask(PLAIN_DATE, DATE_OR_TIMESTAMP)
        )
        .when(DATE_OR_TIMESTAMP.parse(value).isNotNull(), to_mask(DATE_OR_TIMESTAMP))
        .otherwise(0)
    )
