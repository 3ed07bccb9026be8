"""Jobs that reconcile extracts with their source and catalog the raw layer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.projects.shop_models import STAGING_QUERIES
from tablewright.operators.diff import count_differences, diff_by_key
from tablewright.operators.profile import profile_columns
from tablewright.operators.rows import union_with_label
from tablewright.plans.catalog import catalog, catalog_of_schemas
from tablewright.sources.tables import read_table, table_path
from tablewright.warehouse import Warehouse

CATALOGED_TABLES = (
    "raw_customers",
    "raw_orders",
    "raw_payments",
    "raw_users",
    "people",
)
LARGE_TABLES = ("raw_orders", "raw_payments", "user_extracts")
CATALOG_COLUMNS = (
    "table_name",
    "column_name",
    "table_type",
    "column_index",
    "column_type",
    "row_count",
    "null_count",
)

# For each schema, maps its table names to their raw source tables.
LAYERS = {
    "raw": {
        "customers": "raw_customers",
        "orders": "raw_orders",
        "payments": "raw_payments",
    },
    "reporting": {"customers": "raw_users"},
    "raw_old": {"customers": "people"},
}


def extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each extract's drift from live accounts, on all columns and on first name/gender."""
    extracts = read_table(spark, data_dir, "user_extracts")
    users = read_table(spark, data_dir, "raw_users")
    column_sets = {"all": users.columns, "names": ["first_name", "gender"]}
    differences = {
        name: count_differences(extracts, users, columns, per="extracted_at")
        for name, columns in column_sets.items()
    }
    return union_with_label("column_set", differences).selectExpr(
        "extracted_at",
        "column_set",
        "row_count_difference",
        "only_in_left AS only_in_extract",
        "only_in_right AS only_in_users",
        "mismatched_rows",
    )


def accounts_changed_since_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts added, removed or updated since the latest extract, with changed columns."""
    extracts = read_table(spark, data_dir, "user_extracts")
    latest_extract = extracts.filter(
        F.col("extracted_at") == extracts.agg(F.max("extracted_at")).scalar()
    )
    return diff_by_key(latest_extract, read_table(spark, data_dir, "raw_users"), "id")


def raw_layer_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Register the raw tables in place, create a staging view and catalog the whole schema."""
    warehouse = warehouse or Warehouse.scratch(spark)
    for name in CATALOGED_TABLES:
        warehouse[name].attach(table_path(data_dir, name))
    staging_sql = STAGING_QUERIES["stg_orders"].format(
        raw_orders=warehouse["raw_orders"].sql_name
    )
    warehouse["stg_orders"].store_view(staging_sql)
    return catalog(warehouse).select(*CATALOG_COLUMNS)


def layered_catalog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build one catalog for the raw and reporting schemas, whose relation names overlap.

    The retired schema is excluded. A nonexistent schema is also requested and raises no error.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    layers = {name: warehouse.sibling(name) for name in LAYERS}
    for name, tables in LAYERS.items():
        for table, source in tables.items():
            layers[name][table].attach(table_path(data_dir, source))
    layers["reporting"]["orders"].store_view(f"""
        SELECT id AS order_id, user_id AS customer_id, order_date
        FROM {layers["raw"]["orders"].sql_name}
        WHERE status = 'completed'
        """)
    layers["absent"] = Warehouse(spark, f"{warehouse.schema}_absent")
    selected_layers = {name: layers[name] for name in ("raw", "reporting", "absent")}
    return catalog_of_schemas(selected_layers).select("table_schema", *CATALOG_COLUMNS)


def distinct_value_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's cardinality to identify candidate keys and categorical columns."""
    profiles = {
        name: profile_columns(read_table(spark, data_dir, name), estimate_distinct=True)
        for name in LARGE_TABLES
    }
    return union_with_label("table_name", profiles).select(
        "table_name", "column_name", "value_count", "distinct_estimate"
    )
