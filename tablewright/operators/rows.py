"""Helpers for unions, deduplication and unique key validation."""

import functools
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import KeyViolation
from tablewright.functions.logic import any_of
from tablewright.names import Names, as_names, columns, exclude_names


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name, keeping duplicates."""
    return functools.reduce(lambda left, right: left.unionByName(right), dfs)


def union_with_label(label_col: str, dfs: Mapping[object, DataFrame]) -> DataFrame:
    """Union DataFrames, prepending a label column that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(label).alias(label_col), "*") for label, df in dfs.items()
    )


def create_single_row(spark: SparkSession, **values: object) -> DataFrame:
    """Create a single-row DataFrame of literals without starting a Python worker."""
    return spark.range(0, 1, 1, 1).select(
        [F.lit(v).alias(name) for name, v in values.items()]
    )


def latest_per_key(df: DataFrame, key: Names, order_by: Names) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order_by`` values.

    Nulls sort first, and null keys are grouped like any other. Partial aggregation reduces each
    task's output to one row per key before the shuffle.
    """
    values = F.struct(*columns(exclude_names(df.columns, key)))
    latest = F.max_by(values, F.struct(*columns(order_by))).alias("_latest")
    deduplicated = (
        df.groupBy(columns(key)).agg(latest).select(*columns(key), "_latest.*")
    )
    return deduplicated.select(columns(df.columns))


def require_unique_key(df: DataFrame, key: Names, *, allow_null: bool) -> None:
    """Raise ``KeyViolation`` with an example if any key is duplicated or has a disallowed null."""
    is_invalid = F.col("_rows") > 1
    if not allow_null:
        is_invalid |= any_of(col.isNull() for col in columns(key))
    violation = (
        df.groupBy(columns(key))
        .agg(F.count("*").alias("_rows"))
        .filter(is_invalid)
        .first()
    )
    if violation:
        *key_values, count = violation
        example_key = dict(zip(as_names(key), key_values, strict=True))
        raise KeyViolation(f"{count} row(s) have the key {example_key}")
