"""Loading CSV records into a typed table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.text import empty_as_null
from tablewright.functions.types import as_varchar
from tablewright.names import column, require_columns
from tablewright.sources.csv import CsvTable
from tablewright.sources.text_types import (
    STRING,
    TextType,
    infer_types,
    inferred_text_type,
    text_type,
)
from tablewright.warehouse import Relation
from tablewright.warehouse.relation import Properties


def load_seed(
    target: Relation,
    csv: CsvTable,
    column_types: Mapping[str, str | TextType] | None = None,
    *,
    rejects: Relation | None = None,
    properties: Properties | None = None,
) -> DataFrame:
    """Overwrite ``target`` with the CSV records, using the exact column names from the header.

    Undeclared column types are inferred from all values in the column. A malformed record, or a
    value that violates its type or ``varchar`` length, fails the load and leaves the target
    unchanged, unless a ``rejects`` table is given to quarantine it. Values are never truncated.
    """
    column_types = column_types or {}
    require_columns(column_types, csv.header, "declared")
    declared_types = {
        name.lower(): text_type(dtype) for name, dtype in column_types.items()
    }
    # Use positional aliases until the write, so header names cannot collide with internal columns.
    aliases = {f"_value_{index}": name for index, name in enumerate(csv.header)}
    dtypes = {
        alias: declared_types.get(name.lower(), STRING)
        for alias, name in aliases.items()
    }
    undeclared = [
        alias for alias, name in aliases.items() if name.lower() not in declared_types
    ]

    def write_records(df: DataFrame) -> DataFrame:
        if rejects is None:
            df = _fail_on_invalid_records(
                df, "_value_0", f"bad CSV record for {target.name}"
            )
        else:
            rejects.store(df.filter("problem IS NOT NULL").drop(*aliases))
            df = df.filter("problem IS NULL")
        max_lengths = {
            aliases[alias]: dtype.most_characters for alias, dtype in dtypes.items()
        }
        output_columns = [
            column(name) if max_length is None else as_varchar(name, max_length)
            for name, max_length in max_lengths.items()
        ]
        return target.store(
            df.select(*aliases).toDF(*csv.header).select(output_columns), (), properties
        )

    raw_values = {
        alias: empty_as_null(F.get("fields", index))
        for index, alias in enumerate(aliases)
    }
    parsed_df = _parse_fields(csv.records, raw_values, dtypes, aliases)
    if rejects is None and not undeclared:
        return write_records(parsed_df)
    with target.staged(parsed_df) as staged_df:
        return write_records(
            _with_inferred_types(staged_df, undeclared, aliases)
            if undeclared
            else staged_df
        )


def _parse_fields(
    df: DataFrame,
    raw_values: Mapping[str, Column],
    dtypes: Mapping[str, TextType],
    aliases: Mapping[str, str],
) -> DataFrame:
    """Parse the raw ``fields`` strings into typed columns, recording failures in ``problem``."""
    parse_errors = [
        F.when(
            column(alias).isNull() & raw_values[alias].isNotNull(),
            f"{aliases[alias]} is not {dtype.name}",
        )
        for alias, dtype in dtypes.items()
        if dtype.pattern or dtype.most_characters is not None
    ]
    raw_text = F.when(
        F.isnotnull("problem"), F.coalesce("raw_text", F.to_json("fields"))
    )
    return (
        df.withColumns(
            {alias: dtype.parse(raw_values[alias]) for alias, dtype in dtypes.items()}
        )
        .withColumn("problem", F.coalesce("problem", *parse_errors))
        .withColumn("raw_text", raw_text)
        .drop("fields")
    )


def _fail_on_invalid_records(df: DataFrame, alias: str, message: str) -> DataFrame:
    """Raise on invalid records via an output column, since a filter would re-parse every field."""
    error = F.raise_error(F.concat_ws(": ", F.lit(message), "problem", "raw_text"))
    return df.withColumn(
        alias, F.when(F.isnull("problem"), column(alias)).otherwise(error)
    )


def _with_inferred_types(
    df: DataFrame, undeclared: Sequence[str], aliases: Mapping[str, str]
) -> DataFrame:
    """Infer and apply undeclared types. A number that overflows a double invalidates its record."""
    valid_df = df.filter("problem IS NULL")
    values_df = valid_df.select(
        F.posexplode(F.array(*undeclared)).alias("place", "value")
    )
    inferred_types = sorted(infer_types(values_df, "place").collect())
    dtypes = {
        undeclared[row.place]: inferred_text_type(row.inferred_type)
        for row in inferred_types
    }
    fields = F.array(*[column(alias).cast("string") for alias in aliases])
    raw_values = {alias: F.get("fields", index) for index, alias in enumerate(aliases)}
    return _parse_fields(df.withColumn("fields", fields), raw_values, dtypes, aliases)
