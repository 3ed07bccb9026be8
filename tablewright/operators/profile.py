"""Column profiling statistics, computed in a single scan."""

import json

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tablewright.functions.compare import to_comparable
from tablewright.functions.types import get_declared_type
from tablewright.names import column, columns
from tablewright.operators.rows import create_single_row
from tablewright.sizes import sketch_bucket

# 2**15 registers use 16 KB per column and give a standard error of 0.6%.
SKETCH_BITS = 15

_COLUMN_METADATA_TYPE = (
    "array<struct<column_name: string, column_index: int, column_type: string>>"
)


def profile_columns(df: DataFrame, *, estimate_distinct: bool = False) -> DataFrame:
    """Return one row per column: name, position, type and exact row, non-null and null counts.

    ``estimate_distinct`` adds a HyperLogLog estimate of the distinct count. Only counters and
    fixed-size sketches are shuffled, never input rows.

    The counts are computed in a scalar subquery. Spark merges subqueries over the same input, so
    within a query, a table, its simple views and other aggregates over them share one scan.
    """
    index = column("column_index")
    row_count = column("row_count")
    metadata = _column_metadata_literal(df.schema)
    non_null = F.element_at("_values", index)
    aggregates = [
        F.count("*").alias("row_count"),
        F.array(*map(F.count, columns(df.columns))).alias("_values"),
    ]
    stats = [
        row_count,
        non_null.alias("value_count"),
        (row_count - non_null).alias("null_count"),
    ]
    if estimate_distinct:
        df, aggregates = _build_partial_sketches(df)
        stats.append(
            F.least(F.element_at("_distinct", index), non_null).alias(
                "distinct_estimate"
            )
        )
    totals_df = create_single_row(
        df.sparkSession, totals=df.agg(F.struct(*aggregates)).scalar()
    )
    profile_df = totals_df.select(F.inline(metadata), "totals.*")
    return profile_df.select("column_name", index, "column_type", *stats)


def _build_partial_sketches(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """Return partial counts and sketches per task bucket, and the aggregates that merge them."""
    partials_df = df.groupBy(sketch_bucket()).agg(
        F.count("*").alias("_rows"),
        F.array(*map(F.count, columns(df.columns))).alias("_counts"),
        F.array(*map(_distinct_sketch, df.schema)).alias("_sketches"),
    )
    indices = range(len(df.columns))
    merged_sketches = [F.hll_union_agg(F.col("_sketches")[i]) for i in indices]
    return partials_df, [
        F.zeroifnull(F.sum("_rows")).alias("row_count"),
        F.array(*[F.zeroifnull(F.sum(F.col("_counts")[i])) for i in indices]).alias(
            "_values"
        ),
        F.array(*map(F.hll_sketch_estimate, merged_sketches)).alias("_distinct"),
    ]


def _column_metadata_literal(schema: StructType) -> Column:
    """Encode column metadata as a single literal to keep the query plan small for wide tables."""
    metadata = [
        {
            "column_name": field.name,
            "column_index": position,
            "column_type": get_declared_type(field).simpleString(),
        }
        for position, field in enumerate(schema, start=1)
    ]
    return F.from_json(F.lit(json.dumps(metadata)), _COLUMN_METADATA_TYPE)


def _distinct_sketch(field: StructField) -> Column:
    """Build an HLL sketch, hashing first because it supports few types and skips empty strings."""
    value = column(field.name)
    hashed = F.when(value.isNotNull(), F.xxhash64(to_comparable(value, field.dataType)))
    return F.hll_sketch_agg(hashed, SKETCH_BITS)
