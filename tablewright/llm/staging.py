"""Stage intermediate tables in the cluster's shared storage so they survive executor loss."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tablewright.files import get_filesystem_and_path
from tablewright.session import shared_folder

# A broadcast table is built in driver memory, where even a narrow row takes about 100 bytes.
_MAX_BROADCAST_ROWS = 1 << 16
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def new_staging_path(spark: SparkSession) -> str:
    """Return a unique staging path in shared storage."""
    return f"{shared_folder(spark)}/tablewright/corpus_{uuid.uuid4().hex}"


def stage(df: DataFrame) -> DataFrame:
    """Eagerly materialize ``df`` to a staging table that is deleted when the application exits."""
    path = new_staging_path(df.sparkSession)
    staged = _materialize_to_parquet(df, path)
    file_system, staging_dir = get_filesystem_and_path(df.sparkSession, path)
    file_system.deleteOnExit(staging_dir)
    return staged


class Scratch:
    """A temporary directory for one computation's staging tables, deleted on context exit."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_staging_path(spark)

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_: object) -> None:
        file_system, staging_dir = get_filesystem_and_path(self._spark, self._folder)
        file_system.delete(staging_dir, True)

    def stage(self, df: DataFrame) -> DataFrame:
        return _materialize_to_parquet(df, f"{self._folder}/{uuid.uuid4().hex}")


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete shuffle files when a query ends instead of at a later garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous)


def avoid_broadcast_if_large(df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a sort-merge join if ``df``, with up to ``max_rows`` rows, may be too large to broadcast.

    Spark estimates from the file size, which for numeric rows is a fraction of the in-memory size.
    """
    return df.hint("merge") if max_rows > _MAX_BROADCAST_ROWS else df


def compute_num_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold ``total_size``, at least 1."""
    return max(1, math.ceil(total_size / partition_size))


def _materialize_to_parquet(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
