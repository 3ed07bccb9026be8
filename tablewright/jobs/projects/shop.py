"""Full, partial and incremental builds of the shop project."""

from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.conventions import ORDER_MONTH_PARTITION, CHANGE_ORDERING_COLUMNS
from tablewright.jobs.projects.shop_models import (
    RAW_TABLES,
    STAGING_QUERIES,
    cents_to_currency,
    create_shop_project,
    with_cents_paid,
    with_order_history,
)
from tablewright.materializations.incremental import Incremental
from tablewright.materializations.summaries import Summary
from tablewright.operators.joins import lookup, semi_join_batch
from tablewright.operators.rows import (
    latest_per_key,
    create_single_row,
    union_with_label,
)
from tablewright.plans import BuildResult, Seed, Source, build
from tablewright.plans.catalog import store_catalog
from tablewright.sources.batches import pending_batches
from tablewright.sources.tables import read_table, table_path
from tablewright.warehouse import Warehouse

# SQL expression for a row's amount in cents, for each relation with a monetary column.
CENTS_EXPRESSIONS = {
    "raw_payments": "amount",
    "stg_payments": "cents",
    "orders": "CAST(amount AS DECIMAL(30,2)) * 100",
    "customers": "CAST(customer_lifetime_value AS DECIMAL(30,2)) * 100",
}


def build_shop_from_csv(warehouse: Warehouse, csv_folder: str) -> DataFrame:
    """Load ``<csv_folder>/raw_*.csv``, then build, test and catalog the views and marts.

    Writes check results to ``check_results`` and column metadata to ``column_catalog``. Returns
    control totals for reconciling the layers: each relation's type, row count and total amount.
    """
    seeds = [
        Seed(name, f"{csv_folder}/{name}.csv", types)
        for name, types in RAW_TABLES.items()
    ]
    relation_names = list(
        build(create_shop_project(seeds), warehouse).raise_on_failure().outcomes
    )
    amount_totals = {
        name: create_single_row(
            warehouse.spark,
            money_total=warehouse[name]
            .read()
            .agg(cents_to_currency(F.sum(F.expr(cents_expr))))
            .scalar(),
        )
        for name, cents_expr in CENTS_EXPRESSIONS.items()
    }
    catalog_df = store_catalog(
        warehouse, relation_names, union_with_label("table_name", amount_totals)
    )
    return catalog_df.filter("column_index = 1").selectExpr(
        "table_name AS relation_name", "table_type AS kind", "row_count", "money_total"
    )


def customer_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the customer mart: first and latest order dates, order count and lifetime value."""
    return _build_shop(spark, data_dir, warehouse, ["+customers"]).read("customers")


def order_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the order mart: each order's amount by payment method and in total."""
    return _build_shop(spark, data_dir, warehouse, ["+orders"]).read("orders")


def shop_verdicts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build the whole project and return the result of each data quality check."""
    check_results = _build_shop(spark, data_dir, warehouse).check_results
    return check_results.select(
        "model_name", "column_name", "test_name", "failures", "verdict"
    )


def refreshed_customer_mart(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each batch of order changes and recompute the affected customers.

    The order table stores the amount paid per order, so only payments for changed orders are
    aggregated, in a single pass over all pending batches.
    """
    warehouse = warehouse or Warehouse.scratch(spark)

    def run_staging_query(model: str, source: str) -> DataFrame:
        return spark.sql(
            STAGING_QUERIES[model], **{source: read_table(spark, data_dir, source)}
        )

    customers = run_staging_query("stg_customers", "raw_customers").select(
        "customer_id"
    )
    payments = run_staging_query("stg_payments", "raw_payments")
    mart = Summary(
        warehouse["customer_order_history"],
        warehouse["paid_orders"],
        "customer_id",
        lambda orders, filter_affected: with_order_history(
            filter_affected(customers), orders
        ),
    )
    if mart.table.recover() is None:
        orders = run_staging_query("stg_orders", "raw_orders")
        mart.detail.store(
            with_cents_paid(orders, payments),
            ORDER_MONTH_PARTITION,
            order_by="order_id",
        )
        mart.rebuild()

    updates = (
        read_table(spark, data_dir, "order_updates")
        .filter("id IS NOT NULL")
        .select(
            "id",
            "user_id",
            "order_date",
            "status",
            "batch_no",
            *CHANGE_ORDERING_COLUMNS,
        )
    )
    batches = pending_batches(updates, "batch_no", mart.table)
    first_batch = next(batches, None)
    if first_batch is None:
        return mart.table.read()

    changed_ids = updates.filter(F.col("batch_no") >= first_batch.value).selectExpr(
        "id AS order_id", "batch_no"
    )
    payment_totals = with_cents_paid(
        changed_ids.distinct(), semi_join_batch(payments, changed_ids, "order_id")
    )
    with mart.detail.staged(
        payment_totals.filter("cents IS NOT NULL"), "batch_no"
    ) as totals_by_batch:
        for batch in chain([first_batch], batches):
            latest_updates = latest_per_key(batch.rows, "id", CHANGE_ORDERING_COLUMNS)
            orders = spark.sql(STAGING_QUERIES["stg_orders"], raw_orders=latest_updates)
            batch_totals = totals_by_batch.filter(
                F.col("batch_no") == batch.value
            ).drop("batch_no")
            mart.load(
                lookup(orders, batch_totals, "order_id"),
                Incremental(key="order_id"),
                batch.progress,
            )
    return mart.table.read()


def _build_shop(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    select: list[str] | None = None,
) -> BuildResult:
    warehouse = warehouse or Warehouse.scratch(spark)
    for name in RAW_TABLES:
        warehouse[name].attach(table_path(data_dir, name))
    project = create_shop_project(
        Source(name, table=warehouse[name].sql_name) for name in RAW_TABLES
    )
    return build(
        project, warehouse, select=select, with_checks=select is None
    ).raise_on_failure()
