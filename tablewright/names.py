"""Helpers for column and relation names.

Names passed to the library are always treated literally: ``Pay Method`` and ``a.b`` each refer to
a single column. Comparisons are case-insensitive, as in Spark SQL.
"""

import functools
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.errors import ConfigError

Names = str | Iterable[str]


def quote(name: str) -> str:
    """Quote and escape a name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Quote and escape text as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def column(name: str | Column) -> Column:
    """Return the column with this literal name. A ``Column`` is returned unchanged."""
    return _cached_column(name) if isinstance(name, str) else name


def columns(names: Names) -> list[Column]:
    return [column(name) for name in as_names(names)]


def as_names(names: Names) -> tuple[str, ...]:
    """Normalize a single name or an iterable of names to a tuple."""
    return (names,) if isinstance(names, str) else tuple(names)


def exclude_names(names: Names, to_exclude: Names) -> list[str]:
    """Return the names that are not in ``to_exclude``, preserving order."""
    excluded = {name.lower() for name in as_names(to_exclude)}
    return [name for name in as_names(names) if name.lower() not in excluded]


def require_columns(names: Names, available: Iterable[str], role: str) -> None:
    missing = exclude_names(names, available)
    if missing:
        raise ConfigError(f"unknown {role} column: {', '.join(missing)}")


@functools.lru_cache(maxsize=4096)
def _cached_column(name: str) -> Column:
    """Return a cached column. Columns are immutable, and creating one takes about 20 JVM calls."""
    return F.col(quote(name))
