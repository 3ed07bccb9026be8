"""Skew-resistant joins by key.

The right side has at most a few rows per key, so hot keys do not cause join fan-out. Hot keys are
salted when the left side is a stored table. Adaptive query execution (AQE) can split any remaining
skewed partitions, provided each side has its own shuffle rather than reusing an aggregate's.
Comparing keys with ``<=>`` ensures this; when nulls must not match, null keys are filtered from the
right side. No broadcast hints are used; Spark decides based on size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.functions.logic import all_of, any_of
from tablewright.names import Names, column, columns
from tablewright.operators.skew import SALT, salt_hot_keys
from tablewright.sizes import is_large

# Use multiple ranges so that one old key in a batch does not force a scan of all later keys.
NUM_KEY_RANGES = 16


def matching(
    rows: DataFrame, others: DataFrame, key: Names, *, nulls_match: bool = False
) -> DataFrame:
    """Return the rows whose key exists in ``others`` (left semi-join)."""
    return _join(
        rows, others.select(columns(key)).distinct(), key, "left_semi", nulls_match
    )


def not_matching(
    rows: DataFrame,
    others: DataFrame,
    key: Names,
    *,
    nulls_match: bool = False,
    only_if: Column | None = None,
) -> DataFrame:
    """Anti-join ``rows`` with ``others`` on ``key``. Rows that fail ``only_if`` are always kept."""
    keys = others.select(columns(key)).distinct()
    return _join(rows, keys, key, "left_anti", nulls_match, only_if)


def lookup(
    rows: DataFrame, lookup_df: DataFrame, key: Names, *, nulls_match: bool = False
) -> DataFrame:
    """Left join the non-key columns of ``lookup_df``, which must have one row per key."""
    return _join(rows, lookup_df, key, "left", nulls_match)


def join_on_condition(
    rows: DataFrame, right: DataFrame, key: Names, condition: Column, how: str = "inner"
) -> DataFrame:
    """Join on ``key`` and an extra ``condition``. ``right`` should have few rows per key."""
    return _join(rows, right, key, how, nulls_match=False, only_if=condition)


def semi_join_batch(table: DataFrame, batch: DataFrame, key: Names) -> DataFrame:
    """Apply a null-safe semi-join to a table that may be much larger than the batch.

    A large table is first filtered to a few ranges collected from the batch's integer keys. When
    IDs increase over time, Parquet statistics then let Spark skip reading and shuffling older rows.
    """
    if is_large(table):
        for field in batch.select(columns(key)).schema:
            if isinstance(field.dataType, IntegralType):
                table = table.filter(_build_range_filter(batch, column(field.name)))
    return matching(table, batch, key, nulls_match=True)


def _build_range_filter(rows: DataFrame, col: Column) -> Column:
    min_value, max_value = rows.agg(F.min(col), F.max(col)).first()
    bucket = F.width_bucket(col, F.lit(min_value), F.lit(max_value), NUM_KEY_RANGES)
    ranges = rows.groupBy(bucket, col.isNull()).agg(F.min(col), F.max(col)).collect()
    return any_of(
        col.isNull() if is_null else col.between(low, high)
        for _, is_null, low, high in ranges
    )


def _join(
    rows: DataFrame,
    right: DataFrame,
    key: Names,
    how: str,
    nulls_match: bool,
    only_if: Column | None = None,
) -> DataFrame:
    if not nulls_match:
        key_not_null = all_of(col.isNotNull() for col in columns(key))
        right = right.filter(key_not_null)
        if how in ("inner", "left_semi"):
            rows = rows.filter(key_not_null)
    rows, right, key = salt_hot_keys(rows, right, key)
    aliases = {name: f"_join_key_{i}" for i, name in enumerate(key)}
    condition = all_of(
        column(name).eqNullSafe(column(alias)) for name, alias in aliases.items()
    )
    if only_if is not None:
        condition &= only_if
    joined = rows.join(right.withColumnsRenamed(aliases), condition, how)
    return joined.drop(SALT, *aliases.values())
