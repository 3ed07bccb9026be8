"""Table partitioning, which lets a load rewrite only the affected partitions."""

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from tablewright.names import Names, column, columns, quote

_DERIVED_COMMENT = "derived partition: "
_ORIGIN = "__tw_origin"
_NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partition:
    """A partition column.

    If ``expression`` is set, the column is derived from the ``source`` column. It is recomputed on
    every write to stay consistent with the row, and ``Relation.read`` hides it.
    """

    name: str
    source: str
    expression: str | None = None

    @property
    def comment(self) -> str:
        """The column comment that records in the catalog how the column is derived."""
        return _DERIVED_COMMENT + json.dumps(
            {"source": self.source, "expression": self.expression}
        )

    @classmethod
    def from_catalog(cls, name: str, comment: str | None) -> "Partition":
        if is_derived(comment):
            return cls(name, **json.loads(comment.removeprefix(_DERIVED_COMMENT)))
        return cls(name, name)


PartitionBy = str | Partition | Iterable[str | Partition]

# Identifies one partition by the string value of each partition column.
PartitionValues = list[str | None]


def monthly(source: str) -> Partition:
    """Partition a date or timestamp by calendar month, with a separate partition for nulls."""
    quoted = quote(source)
    return Partition(
        f"{source}__month", source, f"year({quoted}) * 100 + month({quoted})"
    )


def ranges(source: str, width: int, most: int = 64) -> Partition:
    """Partition into ranges of ``width`` consecutive values; suits IDs that increase over time.

    Ranges wrap around after ``most`` partitions, which caps the count even for sparse values.
    """
    return Partition(
        f"{source}__range", source, f"pmod({quote(source)} div {width:d}, {most:d})"
    )


def as_partitions(partition_by: PartitionBy) -> tuple[Partition, ...]:
    parts = (
        [partition_by] if isinstance(partition_by, str | Partition) else partition_by
    )
    return tuple(
        Partition(part, part) if isinstance(part, str) else part for part in parts
    )


def is_derived(comment: str | None) -> bool:
    return comment is not None and comment.startswith(_DERIVED_COMMENT)


def derived_columns(df: DataFrame) -> list[str]:
    return [
        field.name for field in df.schema if is_derived(field.metadata.get("comment"))
    ]


def drop_derived_columns(df: DataFrame) -> DataFrame:
    derived = derived_columns(df)
    return df.drop(*derived) if derived else df


def with_partition_columns(df: DataFrame, partitions: Sequence[Partition]) -> DataFrame:
    for part in partitions:
        if part.expression:
            df = df.withColumn(part.name, F.expr(part.expression))
    return df


def repartition_for_write(
    df: DataFrame, partitions: Sequence[Partition], order_by: Names = ()
) -> DataFrame:
    """Rebalance to write few files per partition while splitting large partitions across tasks.

    Files are sorted by ``order_by``. For an unpartitioned table, rows are range-partitioned on
    those columns, so that a batch of adjacent keys touches few files.
    """
    names = [part.name for part in partitions]
    sort_cols = columns(order_by)
    if not partitions:
        if not sort_cols:
            return df
        # Use the input partition ID as a tiebreaker so that a hot key can span several files.
        salted_df = df.withColumn(_ORIGIN, F.spark_partition_id())
        return salted_df.repartitionByRange(*sort_cols, _ORIGIN).sortWithinPartitions(
            sort_cols
        )
    df = with_partition_columns(df, partitions)
    for field in df.select(columns(names)).schema:
        if isinstance(field.dataType, StringType):
            # Partition paths encode "" and null identically, so "" would silently become null.
            value = column(field.name)
            error = F.raise_error(
                F.lit(f"partition column {field.name} holds empty text")
            )
            df = df.withColumn(field.name, F.when(value == "", error).otherwise(value))
    return df.hint("rebalance", *columns(names)).sortWithinPartitions(
        *columns(names), *sort_cols
    )


def collect_partition_values(
    df: DataFrame, partitions: Sequence[Partition]
) -> list[PartitionValues]:
    """Collect distinct partition values, one row per partition, deriving any missing columns."""
    partition_cols = columns(part.name for part in partitions)
    missing = [part for part in partitions if part.name not in df.columns]
    distinct_df = with_partition_columns(df, missing).select(partition_cols).distinct()
    return [row[0] for row in distinct_df.select(_values_as_text(partitions)).collect()]


def build_partition_filter(
    partitions: Sequence[Partition], values: Sequence[PartitionValues]
) -> Column:
    """Build a predicate on partition columns only, so that Spark prunes all other partitions."""
    values_array = F.from_json(F.lit(json.dumps(values)), "array<array<string>>")
    return F.array_contains(values_array, _values_as_text(partitions))


def values_in_folder_name(folder: str) -> PartitionValues:
    """Parse partition values from a Hive-style directory path relative to the table root."""
    values = [unquote(segment.partition("=")[2]) for segment in folder.split("/")]
    return [None if value == _NULL_PARTITION_NAME else value for value in values]


def _values_as_text(partitions: Sequence[Partition]) -> Column:
    return F.array(*[column(part.name).cast("string") for part in partitions])
