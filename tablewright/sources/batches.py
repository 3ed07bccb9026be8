"""Split a feed into labelled batches and find those that a table has not yet loaded."""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import KeyViolation
from tablewright.names import column
from tablewright.warehouse import Relation

LAST_BATCH_PROPERTY = "tablewright.last_batch"

_LABEL_HASH = "batch__hash"


@dataclass(frozen=True, eq=False)
class Batch:
    """A feed batch. ``label`` is its number or time as a string; ``value`` is the typed literal."""

    label: str | None
    value: Column
    rows: DataFrame
    size: int

    @property
    def progress(self) -> dict[str, str]:
        """The table property to commit with this batch so that it is not reprocessed."""
        return {} if self.label is None else {LAST_BATCH_PROPERTY: self.label}


def pending_batches(
    feed: DataFrame, batch_column: str, target: Relation
) -> Iterator[Batch]:
    """Yield the batches after the last one loaded into ``target``, in ascending order.

    The feed is staged once with a partition per batch, so each batch scans only its own rows.
    Pass the raw feed, projected to the required columns, and transform each batch afterwards so
    that a failure does not block earlier batches. Only labels and row counts are collected, and
    batch DataFrames are valid only during iteration. If the target does not exist and the feed is
    empty, yields one empty, unlabelled batch so that the first run can create the table.
    """
    label_col = column(batch_column)
    label_type = feed.select(label_col).schema[0].dataType

    def cast_label(label: str | None) -> Column:
        return F.lit(label).cast(label_type)

    existing = target.recover()
    if existing and LAST_BATCH_PROPERTY in existing.properties:
        last_loaded = cast_label(existing.properties[LAST_BATCH_PROPERTY])
        feed = feed.filter(label_col.isNull() | (label_col > last_loaded))
    row_counts = _count_rows_by_batch(feed, batch_column)
    if existing is None and not row_counts:
        yield Batch(None, cast_label(None), feed, 0)
    elif row_counts:
        with target.staged(
            feed.withColumn(_LABEL_HASH, F.xxhash64(label_col)), _LABEL_HASH
        ) as staged_df:
            for label, size in row_counts.items():
                partition_df = staged_df.filter(
                    F.col(_LABEL_HASH) == F.xxhash64(cast_label(label))
                ).drop(_LABEL_HASH)
                yield Batch(
                    label,
                    cast_label(label),
                    partition_df.filter(label_col == cast_label(label)),
                    size,
                )


def _count_rows_by_batch(feed: DataFrame, batch_column: str) -> dict[str, int]:
    label_col = column(batch_column)
    counts_df = feed.groupBy(label_col).agg(F.count("*").alias("_size"))
    sorted_df = counts_df.coalesce(1).sortWithinPartitions(label_col)
    row_counts = dict(sorted_df.select(label_col.cast("string"), "_size").collect())
    if None in row_counts:
        raise KeyViolation(
            f"{row_counts[None]} row(s) belong to no batch: {batch_column} is null"
        )
    return row_counts
