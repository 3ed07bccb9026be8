"""Date and ``TIMESTAMP_NTZ`` functions that are independent of the session time zone."""

import re
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.names import column

_DATE_FIELDS = ("yyyy", "mm", "dd")


def dateadd(
    value: str | Column, amount: int | Column = 1, unit: str = "hour"
) -> Column:
    """Add calendar units to a timestamp, clamping an out-of-range day to the end of the month."""
    return F.timestamp_add(unit, F.lit(amount), column(value))


def utc_now() -> Column:
    """Return the query start time in UTC, which is constant across rows."""
    epoch = timestamp_literal("1970-01-01")
    return dateadd(epoch, F.unix_micros(F.current_timestamp()), "microsecond")


def timestamp_literal(timestamp: datetime | str | None = None) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal (default: now). Aware datetimes are converted to UTC."""
    timestamp = datetime.now(UTC) if timestamp is None else timestamp
    if isinstance(timestamp, datetime) and timestamp.tzinfo:
        timestamp = timestamp.astimezone(UTC).replace(tzinfo=None)
    return F.lit(str(timestamp)).cast("timestamp_ntz")


def start_of_day(value: str | Column) -> Column:
    return column(value).cast("date").cast("timestamp_ntz")


def parse_date(text: str | Column, date_format: str = "mm/dd/yyyy") -> Column:
    """Strictly parse a date in a SQL format of ``yyyy``, ``mm`` and ``dd``, or return null.

    Spark's datetime patterns treat ``mm`` as minutes and raise on some malformed input, even in
    the ``try_`` functions, so the fields are rearranged into ISO order and cast instead.
    """
    tokens = re.split("(?i)(yyyy|mm|dd)", date_format)
    fields = [token.lower() for token in tokens[1::2]]
    if sorted(fields) != sorted(_DATE_FIELDS):
        raise ConfigError(
            f"date layout {date_format!r} must hold yyyy, mm and dd once each"
        )
    pattern_body = "".join(
        f"([0-9]{{{len(token)}}})" if index % 2 else re.escape(token)
        for index, token in enumerate(tokens)
    )
    pattern = rf"\A{pattern_body}\z"
    replacement = "-".join(f"${fields.index(field) + 1}" for field in _DATE_FIELDS)
    iso_date = F.regexp_replace(column(text), pattern, replacement)
    return F.when(
        column(text).rlike(pattern) & ~iso_date.startswith("0000"),
        iso_date.try_cast("date"),
    )
