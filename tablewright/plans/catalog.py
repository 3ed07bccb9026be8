"""Build a catalog of column statistics for the tables and views in a warehouse."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.names import quote
from tablewright.operators.joins import lookup
from tablewright.operators.profile import profile_columns
from tablewright.operators.rows import (
    create_single_row,
    union_by_name,
    union_with_label,
)
from tablewright.session import checkpoint
from tablewright.warehouse import Warehouse

CATALOG_TABLE = "column_catalog"


def catalog(
    warehouse: Warehouse,
    names: Iterable[str] | None = None,
    *,
    estimate_distinct: bool = False,
) -> DataFrame:
    """Run ``profile_columns`` on the named relations, or on all in the schema by default."""
    relations = [
        warehouse[name] for name in (warehouse.names() if names is None else names)
    ]
    if not relations:
        raise ConfigError(f"schema {warehouse.schema} has nothing to catalog")
    return union_by_name(
        _build_catalog_entries(
            relation.read(), relation.name, relation.describe().kind, estimate_distinct
        )
        for relation in relations
    )


def catalog_of_schemas(
    schemas: Iterable[Warehouse] | Mapping[str, Warehouse],
    *,
    estimate_distinct: bool = False,
) -> DataFrame:
    """Return the combined ``catalog`` of several schemas, with a ``table_schema`` column.

    That column holds the schema name, or its key in a mapping. Missing or empty schemas are skipped.
    """
    warehouses = (
        schemas if isinstance(schemas, Mapping) else {w.schema: w for w in schemas}
    )
    if not warehouses:
        raise ConfigError("name at least one schema to catalog")
    spark = next(iter(warehouses.values())).spark
    catalogs = {
        name: catalog(warehouse, estimate_distinct=estimate_distinct)
        for name, warehouse in warehouses.items()
        if spark.catalog.databaseExists(quote(warehouse.schema)) and warehouse.names()
    }
    if not catalogs:
        placeholder_df = _build_catalog_entries(
            create_single_row(spark, blank=0), "", "", estimate_distinct
        )
        return union_with_label("table_schema", {"": placeholder_df}).limit(0)
    return union_with_label("table_schema", catalogs)


def store_catalog(
    warehouse: Warehouse, names: Iterable[str], table_metrics: DataFrame | None = None
) -> DataFrame:
    """Overwrite ``column_catalog`` with the catalog of the named relations, and return it.

    ``table_metrics`` holds extra metrics keyed by ``table_name``, which are returned but not stored.
    They are evaluated with the catalog, so those written as scalar subqueries need no extra scan.
    """
    table = warehouse[CATALOG_TABLE]
    entries = catalog(warehouse, names)
    if table_metrics is None:
        return table.store(entries.hint("rebalance"))
    enriched_df = checkpoint(
        lookup(entries, table_metrics, "table_name").hint("rebalance")
    )
    table.store(enriched_df.select(entries.columns))
    return enriched_df


def _build_catalog_entries(
    df: DataFrame, name: str, kind: str, estimate_distinct: bool
) -> DataFrame:
    profile = profile_columns(df, estimate_distinct=estimate_distinct)
    return profile.select(
        F.lit(name).alias("table_name"), F.lit(kind).alias("table_type"), "*"
    )
