"""Run a model's Python and pandas functions on the executors."""

import sys
import threading
from collections.abc import Callable, Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewright.names import Names, as_names, columns, exclude_names

# Models are built concurrently, and cloudpickle's registry is process-wide.
_serialization_lock = threading.Lock()


def map_frames(
    df: DataFrame, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a pandas function to each batch of rows. It must process each row independently."""
    pickled_func = _serialize_function(func)

    def process_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(cloudpickle.loads(pickled_func), batches)

    return df.mapInPandas(process_batches, schema)


def map_groups(
    df: DataFrame, key: Names, func: Callable[[pd.DataFrame], pd.DataFrame], schema: str
) -> DataFrame:
    """Apply a pandas function to each group's unordered rows, returning any number of rows.

    The function receives and returns only non-key columns; the key, which may be null, is prepended
    to ``schema``. Each group is held in memory, so aggregate the input to a bounded grain first.
    """
    key = as_names(key)
    pickled_func = _serialize_function(func)
    value_cols = exclude_names(df.columns, key)
    result_schema = StructType.fromDDL(schema)
    output_schema = StructType(
        df.select(columns(key)).schema.fields + result_schema.fields
    )
    arrow_result = to_arrow_schema(result_schema)
    arrow_output = to_arrow_schema(output_schema)

    def process_group(
        group_key: tuple[pa.Scalar, ...], group_table: pa.Table
    ) -> pa.Table:
        result_pdf = cloudpickle.loads(pickled_func)(
            group_table.select(value_cols).to_pandas()
        )
        result = pa.Table.from_pandas(result_pdf, arrow_result, preserve_index=False)
        key_arrays = [pa.repeat(key_value, len(result)) for key_value in group_key]
        return pa.table([*key_arrays, *result.columns], schema=arrow_output)

    return df.groupBy(columns(key)).applyInArrow(process_group, output_schema)


def map_series(
    df: DataFrame,
    key: Names,
    value_cols: Names,
    func: Callable[..., Sequence[object]],
    schema: str,
) -> DataFrame:
    """Reduce each key's series to one row with a Python function.

    The function receives one list per column in ``value_cols``, sorted by the first column, and
    returns the fields of ``schema``. Each series is held in memory, so first aggregate the input to
    a bounded grain, such as one point per day. A single Arrow batch holds thousands of series,
    which avoids the per-group overhead of ``applyInPandas``.
    """
    key, value_cols, pickled_func = (
        as_names(key),
        as_names(value_cols),
        _serialize_function(func),
    )
    sorted_points = F.sort_array(F.collect_list(F.struct(*columns(value_cols)))).alias(
        "_series"
    )
    series = (
        df.groupBy(columns(key))
        .agg(sorted_points)
        .select(
            *columns(key), *[F.col("_series")[name].alias(name) for name in value_cols]
        )
    )
    output_schema = StructType(
        series.schema.fields[: len(key)] + StructType.fromDDL(schema).fields
    )
    arrow_output = to_arrow_schema(output_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reduce_series = cloudpickle.loads(pickled_func)
        for batch in filter(len, batches):
            results = map(
                reduce_series, *[batch[name].to_pylist() for name in value_cols]
            )
            arrays = [*batch.columns[: len(key)], *zip(*results, strict=True)]
            yield pa.record_batch(arrays, schema=arrow_output)

    return series.mapInArrow(process_batches, output_schema)


def _serialize_function(func: Callable) -> bytes:
    """Pickle a function by value so that executors do not need to import its module."""
    module = sys.modules.get(getattr(func, "__module__", None))
    with _serialization_lock:
        if (
            module is None
            or module.__name__ in cloudpickle.list_registry_pickle_by_value()
        ):
            return cloudpickle.dumps(func)
        cloudpickle.register_pickle_by_value(module)
        try:
            return cloudpickle.dumps(func)
        finally:
            cloudpickle.unregister_pickle_by_value(module)
