"""Run vectorized functions on the executors over size-limited Arrow batches of text."""

import itertools
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, from_arrow_type

from tablewright.llm.arrays import find_run_offsets
from tablewright.session import ship_library

# Sized so that a slice's intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20
# Per-row overhead added to the text size, so that slices of empty texts are also bounded.
ROW_BYTES = 256

Batches = Iterable[pa.RecordBatch]


def text_column() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), text_column().alias("text")
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], return_type: pa.DataType
) -> Column:
    """Return a column with one value per text in ``docs``, calling ``func`` once per slice."""
    ship_library(docs.sparkSession)

    def process_batch(texts: pa.Array) -> pa.Array:
        slices = slice_batches([pa.record_batch({"text": texts})])
        return pa.chunked_array(
            [func(batch["text"]) for batch in slices], return_type
        ).combine_chunks()

    return F.arrow_udf(process_batch, from_arrow_type(return_type))(text_column())


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: pa.Schema
) -> DataFrame:
    """Apply ``func`` to each partition as an iterator of Arrow batches."""
    ship_library(df.sparkSession)
    return df.mapInArrow(lambda batches: func(batches), from_arrow_schema(schema))


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], pa.Table], schema: pa.Schema
) -> DataFrame:
    """Group by ``key`` and apply ``func`` to each group. The caller must limit group size."""
    ship_library(df.sparkSession)
    return df.groupBy(key).applyInArrow(
        lambda group: func(group), from_arrow_schema(schema)
    )


def map_cogroups(
    left_df: DataFrame,
    right_df: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: pa.Schema,
) -> DataFrame:
    """Cogroup by ``key`` and apply ``func`` to each cogroup. The caller must limit group size."""
    ship_library(left_df.sparkSession)
    cogroups = left_df.groupBy(key).cogroup(right_df.groupBy(key))
    return cogroups.applyInArrow(
        lambda left, right: func(left, right), from_arrow_schema(schema)
    )


def slice_batches(
    batches: Batches, max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches on row boundaries into slices that exceed ``max_bytes`` by at most one row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        for start, end in itertools.pairwise(
            find_run_offsets(np.cumsum(row_sizes) // max_bytes)
        ):
            yield batch.slice(start, end - start)
