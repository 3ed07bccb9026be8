"""Helpers for passing input rows through an operator without column name collisions."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.llm.staging import avoid_broadcast_if_large, stage
from tablewright.names import columns, exclude_names

ROW = "row"
ROW_HASH = "row_hash"

_COPIES_PER_CHUNK = 1 << 12


def wrap_row(df: DataFrame) -> Column:
    """Pack all columns into a ``ROW`` struct so they cannot collide with intermediate columns."""
    return F.struct(*columns(df.columns)).alias(ROW)


def unwrap_row(df: DataFrame, result_columns: Mapping[str, Column]) -> DataFrame:
    """Unpack the ``ROW`` struct and append ``result_columns``, replacing same-named columns."""
    passthrough_names = exclude_names(df.schema[ROW].dataType.names, result_columns)
    return df.select(
        *[F.col(ROW)[name].alias(name) for name in passthrough_names],
        *[value.alias(name) for name, value in result_columns.items()],
    )


def row_hash(docs: DataFrame) -> Column:
    """Hash all columns, to distinguish rows with a duplicate or null ``doc_id``."""
    values = columns(docs.columns)
    hash_inputs = [value.cast("string") for value in values] + [
        value.isNull() for value in values
    ]
    return F.xxhash64(*hash_inputs).alias(ROW_HASH)


def resample_rows(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each distinct row of ``docs`` according to ``plan``, shuffling the texts once.

    ``plan`` has ``doc_id``, ``ROW_HASH`` and ``copies``. Identical rows are interchangeable, so they
    are deduplicated before the shuffle and their copy counts are summed.
    """
    # Mapping null ids to 0 in the join key is safe because the hash distinguishes the two.
    join_keys = ["doc_id", ROW_HASH]
    doc_id = F.zeroifnull(F.col("doc_id").cast("bigint")).alias("doc_id")
    copy_counts = (
        plan.filter("copies > 0")
        .groupBy(doc_id, ROW_HASH)
        .agg(F.sum("copies").alias("copies"))
    )
    copy_counts = stage(copy_counts)
    num_rows, max_copies = copy_counts.agg(
        F.count("*"), F.zeroifnull(F.max("copies"))
    ).first()
    copy_counts = avoid_broadcast_if_large(copy_counts, num_rows)
    deduplicated = docs.select(doc_id, row_hash(docs), wrap_row(docs)).dropDuplicates(
        join_keys
    )
    return unwrap_row(
        repeat_rows(deduplicated.join(copy_counts, join_keys), max_copies), {}
    )


def repeat_rows(df: DataFrame, max_copies: int) -> DataFrame:
    """Repeat each row ``copies`` times (between 1 and ``max_copies``) and drop that column.

    Large copy counts are first split into chunks and repartitioned to avoid task skew.
    """
    copies = F.col("copies")
    if max_copies > _COPIES_PER_CHUNK:
        remaining_copies = F.explode(
            F.sequence(copies, F.lit(1), F.lit(-_COPIES_PER_CHUNK))
        )
        df = (
            df.withColumn("copies", remaining_copies)
            .withColumn("copies", F.least(copies, F.lit(_COPIES_PER_CHUNK)))
            .repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        )
    return df.withColumn("copies", F.explode(F.sequence(F.lit(1), copies))).drop(
        "copies"
    )
