"""Read raw tables stored as ``<folder>/<name>.parquet``, either a single file or a directory."""

from pyspark.sql import DataFrame, SparkSession

# Limits the micro-batch size when a stream starts with a large backlog.
MAX_BYTES_PER_TRIGGER = 64 << 30


def table_path(folder: str, name: str) -> str:
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table as a stream of its existing and newly arriving files."""
    # A literal streaming path must be a directory, but a glob can match a directory or a file.
    pattern = table_path(folder, "{" + name + "}")
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    return reader.option("maxBytesPerTrigger", MAX_BYTES_PER_TRIGGER).parquet(pattern)
