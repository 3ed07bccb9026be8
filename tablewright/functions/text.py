"""Text helpers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.names import column


def split_part(text: str | Column, delimiter: str, part: int) -> Column:
    """Split on a delimiter and return the given part, or an empty string if out of range.

    ``part`` is 1-based; negative values count from the end.
    """
    return F.split_part(column(text), F.lit(delimiter), F.lit(part))


def empty_as_null(text: str | Column) -> Column:
    return F.nullif(column(text), F.lit(""))


def split_words(text: str | Column) -> Column:
    """Split text into non-empty words on spaces, tabs and line breaks."""
    return F.regexp_extract_all(column(text), F.lit(r"[^ \t\r\n]+"), 0)


def longest_string(strings: Column) -> Column:
    """Return the longest string in an array (the first on ties), or null if the array is empty."""
    return F.aggregate(
        strings,
        F.lit(None).cast("string"),
        lambda acc, text: F.when(F.length(acc) >= F.length(text), acc).otherwise(text),
    )
