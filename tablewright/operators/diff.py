"""Compare two DataFrames, either as multisets of rows or by key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import ConfigError
from tablewright.functions.compare import to_comparable, is_distinct_from
from tablewright.functions.logic import all_of
from tablewright.names import Names, as_names, column, columns, exclude_names
from tablewright.operators.joins import lookup


def count_differences(
    left: DataFrame,
    right: DataFrame,
    compare_cols: Names | None = None,
    per: Names = (),
) -> DataFrame:
    """Count the differences between two multisets of rows on ``compare_cols``.

    By default all columns are compared, and both sides must have the same column names.

    Returns row_count_difference, only_in_left, only_in_right and mismatched_rows, either as one row
    or for each ``per`` group of ``left`` compared with all of ``right``. Duplicate rows are
    aggregated before the shuffle, and ``right`` is not replicated per group.
    """
    unmatched = exclude_names(left.columns, [*right.columns, *as_names(per)])
    unmatched += exclude_names(right.columns, left.columns)
    if compare_cols is None and unmatched:
        raise ConfigError(
            f"only one side has {', '.join(unmatched)}; name the columns to compare"
        )
    schema = right.select(
        columns(right.columns if compare_cols is None else compare_cols)
    ).schema
    left_types = [f.dataType for f in left.select(columns(schema.names)).schema]
    if as_names(per) or left_types != [f.dataType for f in schema]:
        return _diff_by_join(left, right, schema, per)
    return _diff_by_net_count(left, right, schema)


def _diff_by_net_count(
    left: DataFrame, right: DataFrame, schema: StructType
) -> DataFrame:
    """Count differences in a single shuffle by summing +1 for left rows and -1 for right rows.

    Both sides must have the same types, or the union would coerce strings to numbers.
    """
    values = [to_comparable(column(f.name), f.dataType) for f in schema]
    aliases = [f"_value_{i}" for i in range(len(values))]
    signed = left.select(*values, F.lit(1)).union(right.select(*values, F.lit(-1)))
    deltas = (
        signed.toDF(*aliases, "_sign")
        .groupBy(aliases)
        .agg(F.sum("_sign").alias("_surplus"))
    )
    return deltas.selectExpr(
        "zeroifnull(sum(_surplus)) AS row_count_difference",
        "zeroifnull(sum(greatest(_surplus, 0))) AS only_in_left",
        "zeroifnull(sum(greatest(-_surplus, 0))) AS only_in_right",
        "zeroifnull(sum(abs(_surplus))) AS mismatched_rows",
    )


def _diff_by_join(
    left: DataFrame, right: DataFrame, schema: StructType, per: Names
) -> DataFrame:
    row = F.struct(
        *[to_comparable(column(f.name), f.dataType).alias(f.name) for f in schema]
    )
    left_counts = left.groupBy(*columns(per), row.alias("_row")).agg(
        F.count("*").alias("_left")
    )
    right_counts = right.groupBy(row.alias("_row")).agg(F.count("*").alias("_right"))
    totals = (
        lookup(left_counts, right_counts, "_row")
        .groupBy(columns(per))
        .agg(
            F.zeroifnull(F.sum("_left")).alias("_left"),
            F.zeroifnull(F.sum(F.least("_left", F.zeroifnull("_right")))).alias(
                "_common"
            ),
        )
        .withColumn("_right", right.agg(F.count("*")).scalar())
    )
    return totals.select(
        *columns(per),
        F.expr("_left - _right AS row_count_difference"),
        F.expr("_left - _common AS only_in_left"),
        F.expr("_right - _common AS only_in_right"),
        F.expr("_left + _right - 2 * _common AS mismatched_rows"),
    )


def diff_by_key(old_df: DataFrame, new_df: DataFrame, key: Names) -> DataFrame:
    """Return the ``added``, ``removed`` and ``changed`` keys, with the names of changed columns.

    Both sides must have one row per key. The columns of ``new_df`` are compared in schema order.
    """
    key = as_names(key)
    schema = new_df.select(columns(exclude_names(new_df.columns, key))).schema
    before, after = F.col("_old"), F.col("_new")
    row_struct = F.struct(*columns([*key, *schema.names]))
    joined = old_df.select(row_struct.alias("_old")).join(
        new_df.select(row_struct.alias("_new")),
        all_of(before[name].eqNullSafe(after[name]) for name in key),
        "full",
    )
    changed_columns = F.concat_ws(
        ",",
        *[
            F.when(is_distinct_from(before[f.name], after[f.name], f.dataType), f.name)
            for f in schema
        ],
    )
    diff_kind = (
        F.when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .when(changed_columns != "", "changed")
    )
    return joined.select(
        *[F.coalesce(after[name], before[name]).alias(name) for name in key],
        diff_kind.alias("diff_kind"),
        F.when(before.isNotNull() & after.isNotNull(), changed_columns).alias(
            "changed_columns"
        ),
    ).filter(F.col("diff_kind").isNotNull())
