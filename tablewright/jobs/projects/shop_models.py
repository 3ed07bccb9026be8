"""The shop project: three staging views, the order and customer marts, and their checks."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.jobs.conventions import ORDER_STATUSES, PAYMENT_METHODS
from tablewright.operators.checks import AcceptedValues, NotNull, Relationships, Unique
from tablewright.operators.joins import lookup
from tablewright.operators.metrics import sums_by_category
from tablewright.plans import Model, Project, Seed, Source, View

# Column types for each raw table when it is loaded from CSV.
RAW_TABLES = {
    "raw_customers": {"id": "bigint", "first_name": "text", "last_name": "text"},
    "raw_orders": {
        "id": "bigint",
        "user_id": "bigint",
        "order_date": "date",
        "status": "text",
    },
    "raw_payments": {
        "id": "bigint",
        "order_id": "bigint",
        "payment_method": "text",
        "amount": "int",
    },
}

STAGING_QUERIES = {
    "stg_customers": "SELECT id AS customer_id, first_name, last_name FROM {raw_customers}",
    "stg_orders": """
        SELECT id AS order_id, user_id AS customer_id, order_date, status FROM {raw_orders}
    """,
    "stg_payments": """
        SELECT id AS payment_id, order_id, payment_method, amount / 100 AS amount, amount AS cents
        FROM {raw_payments}
    """,
}

PRIMARY_KEYS = {
    "stg_customers": "customer_id",
    "stg_orders": "order_id",
    "stg_payments": "payment_id",
    "customers": "customer_id",
    "orders": "order_id",
}

CHECKS = (
    *(
        check(model, key)
        for model, key in PRIMARY_KEYS.items()
        for check in (Unique, NotNull)
    ),
    AcceptedValues("stg_orders", "status", ORDER_STATUSES),
    AcceptedValues("stg_payments", "payment_method", PAYMENT_METHODS),
    AcceptedValues("orders", "status", ORDER_STATUSES),
    Relationships("orders", "customer_id", to="customers", field="customer_id"),
    NotNull("orders", "customer_id"),
    NotNull("orders", "amount"),
    *(NotNull("orders", f"{method}_amount") for method in PAYMENT_METHODS),
)


def create_shop_project(raw_tables: Iterable[Source | Seed]) -> Project:
    staging = [Model(name, query, View()) for name, query in STAGING_QUERIES.items()]
    marts = [Model("orders", orders), Model("customers", customers)]
    return Project([*raw_tables, *staging, *marts], CHECKS)


def orders(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Return orders with amounts paid per method and in total; null if there are no payments."""
    method_totals = sums_by_category("payment_method", "cents", PAYMENT_METHODS)
    payment_totals = stg_payments.groupBy("order_id").agg(
        *[
            cents_to_currency(cents).alias(f"{method}_amount")
            for method, cents in method_totals.items()
        ],
        cents_to_currency(F.sum("cents")).alias("amount"),
    )
    return lookup(stg_orders, payment_totals, "order_id")


def customers(
    stg_customers: DataFrame, stg_orders: DataFrame, stg_payments: DataFrame
) -> DataFrame:
    """Return customers with order history and lifetime value; null if they have no orders."""
    return with_order_history(stg_customers, with_cents_paid(stg_orders, stg_payments))


def with_cents_paid(stg_orders: DataFrame, stg_payments: DataFrame) -> DataFrame:
    """Add the total cents paid per order. Payments are pre-aggregated to avoid join fan-out."""
    payment_totals = stg_payments.groupBy("order_id").agg(F.sum("cents").alias("cents"))
    return lookup(stg_orders, payment_totals, "order_id")


def with_order_history(stg_customers: DataFrame, paid_orders: DataFrame) -> DataFrame:
    # Duplicate order rows count their payments again, which can overflow a 64-bit sum.
    total_cents = F.sum(F.col("cents").cast("decimal(19,0)"))
    history = paid_orders.groupBy("customer_id").agg(
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.count("order_id").alias("number_of_orders"),
        cents_to_currency(total_cents).alias("customer_lifetime_value"),
    )
    return lookup(stg_customers, history, "customer_id")


def cents_to_currency(cents: Column) -> Column:
    """Convert cents to currency units. Apply after summing so totals don't depend on row order."""
    return cents.cast("double") / 100
