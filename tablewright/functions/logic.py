"""Helpers for combining boolean conditions."""

import functools
import operator
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

Expression = str | Column


def expression(value: Expression) -> Column:
    """Parse a SQL expression string, or return a ``Column`` unchanged."""
    return F.expr(value) if isinstance(value, str) else value


def all_of(conditions: Iterable[Expression]) -> Column:
    predicates = [expression(condition) for condition in conditions]
    return functools.reduce(operator.and_, predicates) if predicates else F.lit(True)


def any_of(conditions: Iterable[Expression]) -> Column:
    predicates = [expression(condition) for condition in conditions]
    return functools.reduce(operator.or_, predicates) if predicates else F.lit(False)


def holds(condition: Expression) -> Column:
    """Evaluate a condition, treating null as false."""
    return F.coalesce(expression(condition), F.lit(False))
