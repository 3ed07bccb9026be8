"""Globally ordered row numbers and running totals that avoid a single-partition window."""

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewright.names import Names, as_names, column, columns
from tablewright.operators.joins import lookup
from tablewright.session import checkpoint

RANGE_ID = "_range"
RANGE_POSITION = "_place"

# monotonically_increasing_id stores a row's position within its partition in the low 33 bits.
_PARTITION_POSITION_MASK = (1 << 33) - 1


def sort_into_ranges(
    df: DataFrame, order_by: Names, num_ranges: int | None = None
) -> DataFrame:
    """Range partition and sort ascending, adding zero-based ``RANGE_ID`` and ``RANGE_POSITION``.

    The input partition ID breaks ties, so a heavily repeated sort key can span multiple ranges.
    Range boundaries are sampled, so the result is checkpointed to keep it stable across actions.
    """
    # Set an explicit count: identical rows compress so well that AQE would coalesce their ranges.
    num_ranges = num_ranges or int(
        df.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    return checkpoint(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(num_ranges, *columns(order_by), "_origin")
        .sortWithinPartitions(columns(order_by))
        .select(
            *columns(df.columns),
            F.spark_partition_id().alias(RANGE_ID),
            F.monotonically_increasing_id()
            .bitwiseAND(_PARTITION_POSITION_MASK)
            .alias(RANGE_POSITION),
        )
    )


def add_row_numbers(df: DataFrame, order_by: Names, name: str = "row_no") -> DataFrame:
    """Prepend a column of one-based row numbers in ascending ``order_by`` order.

    Rows are numbered within each range, then offset by the row count of all preceding ranges.
    """
    sorted_df = sort_into_ranges(df, order_by)
    counts = dict(sorted_df.groupBy(RANGE_ID).count().collect())
    ordered_counts = (
        counts.get(range_id, 0) for range_id in range(max(counts, default=0))
    )
    offsets_csv = ",".join(map(str, itertools.accumulate(ordered_counts, initial=1)))
    offset = F.split(F.lit(offsets_csv), ",").cast("array<bigint>")[F.col(RANGE_ID)]
    return sorted_df.select(
        (offset + F.col(RANGE_POSITION)).alias(name), *columns(df.columns)
    )


def running_total(
    df: DataFrame, value_col: str, order_by: Names, name: str, within: Names = ()
) -> DataFrame:
    """Add the inclusive cumulative sum of ``value_col``, restarting for each ``within`` group.

    Unlike a window over the whole group, this splits a large group into range partitions. Each is
    summed independently, then offset by the totals of the group's preceding ranges.
    """
    sorted_df = sort_into_ranges(df, [*as_names(within), *as_names(order_by)])
    key = [RANGE_ID, *as_names(within)]
    group_window = Window.partitionBy(columns(within)).orderBy(RANGE_ID)
    preceding = group_window.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        sorted_df.groupBy(columns(key))
        .agg(F.sum(column(value_col)).alias("_total"))
        .withColumn("_carry", F.sum("_total").over(preceding))
        .drop("_total")
    )
    cumsum = F.sum(column(value_col)).over(
        Window.partitionBy(columns(key)).orderBy(RANGE_POSITION)
    )
    joined = lookup(sorted_df, offsets, key, nulls_match=True)
    return joined.select(
        *columns(df.columns), (cumsum + F.zeroifnull("_carry")).alias(name)
    )
