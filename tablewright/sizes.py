"""Size estimates and plan checks that use the optimizer instead of scanning the data.

These estimates are only used to choose between equivalent plans, so they never affect results.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LARGE_TABLE_SETTING = "spark.tablewright.largeTableBytes"
DEFAULT_LARGE_TABLE_BYTES = 1 << 30

_NUM_SKETCH_BUCKETS = 1024


def sketch_bucket() -> Column:
    """Assign input partitions to buckets so that their sketches can be merged in two stages."""
    return (F.spark_partition_id() % _NUM_SKETCH_BUCKETS).alias("_share")


def is_large(df: DataFrame) -> bool:
    threshold = df.sparkSession.conf.get(
        LARGE_TABLE_SETTING, str(DEFAULT_LARGE_TABLE_BYTES)
    )
    return _estimated_bytes(df) >= int(threshold)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size is within Spark's auto-broadcast join threshold."""
    conf = df.sparkSession._jsparkSession.sessionState().conf()
    return _estimated_bytes(df) <= conf.autoBroadcastJoinThreshold()


def is_file_scan(df: DataFrame) -> bool:
    """Return whether the plan is a plain file scan, which is cheap to rerun in a stable order."""
    plan = _optimized_plan(df)
    while plan.nodeName() in ("Project", "Filter"):
        plan = plan.child()
    is_relation = plan.nodeName() == "LogicalRelation"
    return (
        is_relation and plan.relation().getClass().getSimpleName() == "HadoopFsRelation"
    )


def repartition_if_small(df: DataFrame, origin: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores before expensive per-row work.

    Large inputs already have enough partitions. Spark greatly overestimates the size of a join, so
    pass the join's base table as ``origin`` to use its size instead.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if is_large(df if origin is None else origin)
        else df.repartition(parallelism)
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(_optimized_plan(df).stats().sizeInBytes()))


def _optimized_plan(df: DataFrame) -> JavaObject:
    return df._jdf.queryExecution().optimizedPlan()
