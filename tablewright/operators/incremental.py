"""Incremental load strategies. Each takes a target and a batch and returns the updated target.

Composite keys are compared as tuples, and all key comparisons are null-safe.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.logic import Expression, all_of
from tablewright.names import Names, column, columns, exclude_names
from tablewright.operators.joins import lookup, not_matching


def delete_insert(
    target: DataFrame,
    batch: DataFrame,
    key: Names,
    predicates: Sequence[Expression] = (),
) -> DataFrame:
    """Delete the target rows whose key is in the batch, then insert the whole batch.

    ``predicates`` on the target's columns restrict only the delete, not the insert.
    """
    retained = not_matching(
        target, batch, key, nulls_match=True, only_if=all_of(predicates)
    )
    return retained.unionByName(batch)


def merge(
    target: DataFrame,
    batch: DataFrame,
    key: Names,
    predicates: Sequence[Expression] = (),
    protected: Names = (),
) -> DataFrame:
    """Upsert the batch into the target by key.

    The batch must have one row per key, and its nulls overwrite existing values. Only target rows
    that satisfy ``predicates`` can match. The ``protected`` columns are never updated.

    Uses a left join and a key-only anti-join instead of a full outer join, for which Spark could
    neither broadcast a small batch nor split skewed partitions.
    """
    update_cols = exclude_names(exclude_names(target.columns, key), protected)
    values = F.struct(*columns(update_cols))
    incoming = column("_incoming")
    source = batch.select(*columns(key), values.alias("_incoming"))
    is_matched = all_of([incoming.isNotNull(), *predicates])
    updated = (
        lookup(target, source, key, nulls_match=True)
        .withColumn("_merged", F.when(is_matched, incoming).otherwise(values))
        .select(*columns(exclude_names(target.columns, update_cols)), "_merged.*")
        .select(columns(target.columns))
    )
    inserted = not_matching(
        batch, target.filter(all_of(predicates)), key, nulls_match=True
    )
    return updated.unionByName(inserted)


def filter_after_high_water_mark(
    batch: DataFrame,
    target: DataFrame,
    watermark_col: str,
    lookback: timedelta | int | None = None,
) -> DataFrame:
    """Return batch rows strictly after the target's maximum ``watermark_col`` minus ``lookback``.

    Returns no rows if the target has no non-null value in that column.
    """
    max_value = F.max(column(watermark_col))
    watermark = target.agg(
        max_value if lookback is None else max_value - F.lit(lookback)
    ).scalar()
    return batch.filter(column(watermark_col) > watermark)


def drop_stale(
    batch: DataFrame, target: DataFrame, key: Names, order_by: Names
) -> DataFrame:
    """Drop batch rows older than the target's latest version of the same key. Nulls sort first.

    Filter a large target to the batch's keys before passing it in.
    """
    version = F.struct(*columns(order_by))
    latest_versions = target.groupBy(columns(key)).agg(F.max(version).alias("_stored"))
    joined = lookup(batch, latest_versions, key, nulls_match=True)
    return joined.filter(
        F.col("_stored").isNull() | (version >= F.col("_stored"))
    ).drop("_stored")
