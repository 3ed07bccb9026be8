"""Impact analysis of how deduplicating payments would change the marts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.joins import lookup
from tablewright.operators.rows import create_single_row, union_with_label
from tablewright.plans import Model, Project, Source, View, build
from tablewright.plans.trial import try_changes
from tablewright.sources.tables import table_path
from tablewright.warehouse import Warehouse

SOURCES = ("raw_customers", "raw_orders", "raw_payments")
PROPOSED_MODEL = Model("stg_payments", "SELECT DISTINCT * FROM {raw_payments}", View())

# Column holding the amount in cents, for each relation that has one.
CENTS_EXPRESSIONS = {"stg_payments": "amount", "orders": "cents", "customers": "cents"}


def distinct_payments_trial(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Try the change in a schema of its own, and compare rows and money with the live relations."""
    live = warehouse or Warehouse.scratch(spark)
    trial = live.sibling("trial")
    project = Project(
        [
            *(Source(name, table_path(data_dir, name)) for name in SOURCES),
            Model("stg_orders", "SELECT id, user_id FROM {raw_orders}", View()),
            Model("stg_payments", "SELECT * FROM {raw_payments}", View()),
            Model("orders", orders),
            Model("customers", customers),
        ]
    )
    build(project, live).raise_on_failure()
    report = try_changes(project, [PROPOSED_MODEL], live, trial)
    amount_totals = {
        name: create_single_row(
            spark,
            live_cents=live[name].read().agg(F.sum(cents_column)).scalar(),
            trial_cents=trial[name].read().agg(F.sum(cents_column)).scalar(),
        )
        for name, cents_column in CENTS_EXPRESSIONS.items()
    }
    return lookup(
        report, union_with_label("relation_name", amount_totals), "relation_name"
    )


def orders(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    payment_totals = stg_payments.groupBy(F.col("order_id").alias("id")).agg(
        F.sum("amount").alias("cents")
    )
    return lookup(stg_orders, payment_totals, "id")


def customers(raw_customers: DataFrame, orders: DataFrame) -> DataFrame:
    customer_totals = orders.groupBy(F.col("user_id").alias("id")).agg(
        F.sum("cents").alias("cents")
    )
    return lookup(raw_customers.select("id"), customer_totals, "id")
