"""Keys composed of columns or SQL expressions, such as ``lower(email)``."""

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.names import Names, as_names, column, exclude_names


def resolve_column_or_expr(
    rows: DataFrame, name_or_expr: str, role: str = "key"
) -> Column:
    """Resolve a string as a column of ``rows``, falling back to parsing it as a SQL expression."""
    if not exclude_names(name_or_expr, rows.columns):
        return column(name_or_expr)
    try:
        expr = F.expr(f"({name_or_expr}\n)")
        rows.select(expr)
    except AnalysisException as error:
        raise ConfigError(
            f"unknown {role} column or expression: {name_or_expr}"
        ) from error
    return expr


class Key:
    """A DataFrame key. ``names`` lists its columns, including computed ones added by ``attach``."""

    def __init__(self, parts: Names, rows: DataFrame):
        exprs = {
            part: resolve_column_or_expr(rows, part)
            for part in exclude_names(parts, rows.columns)
        }
        aliases = {part: f"__tw_key_{i}" for i, part in enumerate(exprs)}
        self.names = tuple(aliases.get(part, part) for part in as_names(parts))
        self._computed = {aliases[part]: expr for part, expr in exprs.items()}

    def attach(self, rows: DataFrame) -> DataFrame:
        return rows.withColumns(self._computed) if self._computed else rows

    def detach(self, rows: DataFrame) -> DataFrame:
        return rows.drop(*self._computed) if self._computed else rows
