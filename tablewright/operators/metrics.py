"""Declarative measures and dimensions, and the aggregations built from them."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tablewright.errors import ConfigError
from tablewright.names import Names, as_names, column, columns
from tablewright.operators.joins import lookup
from tablewright.sizes import sketch_bucket

AGGREGATES = {
    "sum": F.sum,
    "count": F.count,
    "count_distinct": F.count_distinct,
    "count_if": F.count_if,
    "min": F.min,
    "max": F.max,
    "average": F.avg,
}
GRAINS = ("day", "week", "month", "quarter", "year")

# A KLL sketch of this size has a rank error of at most n / 5000 with 99% confidence.
QUANTILE_SKETCH_SIZE = 16384


@dataclass(frozen=True)
class Measure:
    """A named measure that applies one of ``AGGREGATES`` to a SQL expression."""

    name: str
    aggregate: str
    expression: str = "1"

    def __post_init__(self) -> None:
        if self.aggregate not in AGGREGATES:
            raise ConfigError(
                f"aggregate must be one of {tuple(AGGREGATES)}: {self.aggregate!r}"
            )

    def as_column(self) -> Column:
        return AGGREGATES[self.aggregate](F.expr(self.expression)).alias(self.name)


@dataclass(frozen=True)
class Dimension:
    """A column or SQL expression to group by, optionally truncated to a date ``grain``."""

    name: str
    expression: str | None = None
    grain: str | None = None

    def __post_init__(self) -> None:
        if self.grain not in (None, *GRAINS):
            raise ConfigError(f"grain must be one of {GRAINS}: {self.grain!r}")

    def as_column(self) -> Column:
        value = F.expr(self.expression) if self.expression else column(self.name)
        if self.grain:
            day = value.cast("date")
            value = day if self.grain == "day" else F.trunc(day, self.grain)
        return value.alias(self.name)


def compute_metrics(
    df: DataFrame, measures: Sequence[Measure], dimensions: Sequence[Dimension] = ()
) -> DataFrame:
    """Aggregate the measures for each combination of dimension values present, including nulls."""
    grouped = df.groupBy([dimension.as_column() for dimension in dimensions])
    return grouped.agg(*[measure.as_column() for measure in measures])


def fill_calendar(
    df: DataFrame, day: str, series_key: Names, measures: Names
) -> DataFrame:
    """Zero-fill missing dates in every series, from the table's earliest date to its latest.

    Expects daily ``compute_metrics`` output, so size scales with the date range, not the raw data.
    """
    bounds = df.agg(
        F.struct(F.min(column(day)).alias("first"), F.max(column(day)).alias("last"))
    )
    date_spine = (
        df.select(columns(series_key))
        .distinct()
        .withColumn("_span", bounds.scalar())
        .select(
            *columns(series_key),
            F.explode(F.sequence("_span.first", "_span.last")).alias(day),
        )
    )
    joined = lookup(date_spine, df, [*as_names(series_key), day], nulls_match=True)
    return joined.withColumns(
        {name: F.zeroifnull(column(name)) for name in as_names(measures)}
    )


def running_total(measure: str, day: str, series_key: Names) -> Column:
    """Return the cumulative sum of a daily measure. Each series must have one row per day."""
    window = Window.partitionBy(columns(series_key)).orderBy(column(day))
    return F.sum(column(measure)).over(window.rowsBetween(Window.unboundedPreceding, 0))


def sums_by_category(
    category_col: str, value_col: str, categories: Iterable[object]
) -> dict[object, Column]:
    """Build a conditional sum for each category, treating rows of other categories as zero."""
    return {
        category: F.sum(
            F.when(column(category_col) == category, column(value_col)).otherwise(0)
        )
        for category in categories
    }


def estimate_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    group_by: Names = (),
) -> DataFrame:
    """Return ``value_count`` and one column per named quantile for each group, ignoring nulls.

    ``value_col`` must be numeric. Estimates come from a two-stage aggregation of KLL sketches, so
    no group is sorted or collected into a single task.
    """
    value_type = df.select(column(value_col)).schema[0].dataType
    sketch_type = "bigint" if isinstance(value_type, IntegralType) else "double"

    def kll(function_name: str, *args: Column) -> Column:
        return F.call_function(f"kll_{function_name}_{sketch_type}", *args)

    def get_quantile(probability: float) -> Column:
        quantile = kll(
            "sketch_get_quantile", F.col("_sketch"), F.lit(float(probability))
        )
        return F.when(F.col("value_count") > 0, quantile.cast(value_type))

    sketch = kll(
        "sketch_agg", column(value_col).cast(sketch_type), F.lit(QUANTILE_SKETCH_SIZE)
    )
    return (
        df.filter(column(value_col).isNotNull())
        .groupBy(*columns(group_by), sketch_bucket())
        .agg(F.count("*").alias("_count"), sketch.alias("_sketch"))
        .groupBy(columns(group_by))
        .agg(F.zeroifnull(F.sum("_count")), kll("merge_agg", F.col("_sketch")))
        .toDF(*as_names(group_by), "value_count", "_sketch")
        .withColumns({name: get_quantile(p) for name, p in probabilities.items()})
        .drop("_sketch")
    )
