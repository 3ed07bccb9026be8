"""Models that select, join, aggregate and sort the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.conventions import ORDER_STATUSES, UNSETTLED_STATUSES
from tablewright.jobs.projects.shop_models import STAGING_QUERIES
from tablewright.operators.joins import (
    lookup,
    matching,
    not_matching,
    join_on_condition,
)
from tablewright.operators.metrics import sums_by_category
from tablewright.operators.ordering import add_row_numbers
from tablewright.operators.rows import create_single_row, union_with_label
from tablewright.sources.tables import read_table

FREQUENT_CUSTOMERS_SQL = """
WITH order_counts AS (
    SELECT user_id, count(*) AS order_count
    FROM {raw_orders}
    WHERE user_id IS NOT NULL
    GROUP BY user_id
),
compared AS (
    SELECT *, (SELECT avg(order_count) FROM order_counts) AS mean_orders FROM order_counts
)
SELECT * FROM compared WHERE order_count > mean_orders
"""

PAYMENT_REPORT_SQL = """
SELECT order_id, count(*) AS payment_count, sum(amount) AS total_cents
FROM {raw_payments}
WHERE payment_method = :method AND amount >= :minimum
GROUP BY order_id
"""
PAYMENT_REPORT_PARAMS = (
    {"method": "credit_card", "minimum": 2000},
    {"method": "gift_card", "minimum": 0},
    {"method": "o'clock", "minimum": 0},
)

USUAL_CENTS_PER_ITEM = 1000


def change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the change feed by name, pruning the scan to these columns and one nested field."""
    changes = read_table(spark, data_dir, "order_updates")
    return changes.select("change_id", "batch_no", "id", "status", "shipping.carrier")


def staged_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with the column names used by the marts."""
    orders = read_table(spark, data_dir, "raw_orders")
    return spark.sql(STAGING_QUERIES["stg_orders"], raw_orders=orders)


def orders_to_follow_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return old or large orders that have a customer ID and a null or unsettled status."""
    return (
        read_table(spark, data_dir, "raw_orders")
        .filter(F.isnotnull("user_id"))
        .filter(F.isnull("status") | F.col("status").isin(*UNSETTLED_STATUSES))
        .filter("order_date < DATE '2025-06-01' OR NOT item_count < 5")
        .select("id", "user_id", "order_date", "status", "item_count")
    )


def frequent_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers with an above-average order count."""
    return spark.sql(
        FREQUENT_CUSTOMERS_SQL, raw_orders=read_table(spark, data_dir, "raw_orders")
    )


def payment_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a parameterized query once per report. Values are bound, never interpolated."""
    payments = read_table(spark, data_dir, "raw_payments")
    reports = {
        call_no: spark.sql(PAYMENT_REPORT_SQL, params, raw_payments=payments)
        for call_no, params in enumerate(PAYMENT_REPORT_PARAMS, start=1)
    }
    return union_with_label("call_no", reports)


def unusually_large_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join orders to their payments that exceed the usual amount for the item count."""
    orders = read_table(spark, data_dir, "raw_orders")
    order_sizes = orders.select(F.col("id").alias("order_id"), "user_id", "item_count")
    payments = read_table(spark, data_dir, "raw_payments")
    amounts = payments.select("order_id", F.col("id").alias("payment_id"), "amount")
    is_large = (
        F.col("amount") > F.col("item_count").cast("bigint") * USUAL_CENTS_PER_ITEM
    )
    large_payments = join_on_condition(amounts, order_sizes, "order_id", is_large)
    return large_payments.select(
        "order_id", "user_id", "item_count", "payment_id", "amount"
    )


def orders_with_account_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all orders with the customer's current email, or null if there is no account."""
    orders = read_table(spark, data_dir, "raw_orders").selectExpr(
        "id AS order_id", "user_id"
    )
    accounts = read_table(spark, data_dir, "raw_users").selectExpr(
        "id AS user_id", "email"
    )
    return lookup(orders, accounts, "user_id")


def orders_at_revisited_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return past orders whose customer and store pair also appears in the change feed."""
    orders = read_table(spark, data_dir, "raw_orders")
    updates = read_table(spark, data_dir, "order_updates")
    matched_orders = matching(orders, updates, ("user_id", "store_code"))
    return matched_orders.select("id", "user_id", "store_code", "order_date")


def customers_without_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customers that appear in neither the order export nor the change feed."""
    export_user_ids, update_user_ids = (
        read_table(spark, data_dir, name).selectExpr("user_id AS id")
        for name in ("raw_orders", "order_updates")
    )
    return not_matching(
        read_table(spark, data_dir, "raw_customers"),
        export_user_ids.union(update_user_ids),
        "id",
    )


def order_coupons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each order's coupon list into one row per code, with its 1-based position."""
    return (
        read_table(spark, data_dir, "raw_orders")
        .select("id", F.posexplode(F.split("coupon_codes", ",")))
        .filter("col != ''")
        .selectExpr("id AS order_id", "pos + 1 AS code_index", "col AS coupon_code")
    )


def store_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order counts, items and date range by store. Online orders have a null store."""
    by_store = read_table(spark, data_dir, "raw_orders").groupBy("store_code")
    return by_store.agg(
        F.count("*").alias("order_count"),
        F.count("user_id").alias("identified_count"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("most_recent_order"),
        F.sum("item_count").alias("item_total"),
    )


def items_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each customer's item totals into one column per order status."""
    status_totals = sums_by_category("status", "item_count", ORDER_STATUSES)
    by_customer = read_table(spark, data_dir, "raw_orders").groupBy("user_id")
    return by_customer.agg(
        *[total.alias(f"{status}_items") for status, total in status_totals.items()]
    )


def payment_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute control totals for reconciling a payments load with its source."""
    return read_table(spark, data_dir, "raw_payments").agg(
        F.count("*").alias("row_count"),
        F.count("amount").alias("amount_count"),
        F.sum("amount").alias("total_cents"),
        F.min("amount").alias("least_cents"),
        F.max("amount").alias("greatest_cents"),
        F.max("id").alias("greatest_id"),
    )


def known_emails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct email addresses across all extracts."""
    return read_table(spark, data_dir, "user_extracts").select("email").distinct()


def numbered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign row numbers to all orders, sorted by date, customer, ID and status."""
    sort_columns = ["order_date", "user_id", "id", "status"]
    return add_row_numbers(
        read_table(spark, data_dir, "raw_orders").select(sort_columns), sort_columns
    )


def largest_payments(spark: SparkSession, data_dir: str, limit: int = 100) -> DataFrame:
    """Return the top ``limit`` payments by amount. Each task keeps only its own top rows."""
    tiebreakers = [
        F.asc_nulls_last(name) for name in ("id", "order_id", "payment_method")
    ]
    payments = read_table(spark, data_dir, "raw_payments")
    return payments.orderBy(F.desc_nulls_last("amount"), *tiebreakers).limit(limit)


def contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union contacts from all sources, plus a placeholder row for facts with no known contact."""
    contacts = {
        name: read_table(spark, data_dir, name).select("id", "first_name", "last_name")
        for name in ("raw_customers", "raw_users", "people")
    }
    contacts["placeholder"] = create_single_row(
        spark, id=-1, first_name="Unknown", last_name=None
    )
    return union_with_label("origin", contacts)
