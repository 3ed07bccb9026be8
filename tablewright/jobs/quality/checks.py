"""Data quality checks on the raw tables, returning violations or per-check results."""

import functools
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.conventions import (
    EXPORTED_AT,
    GENDERS,
    ORDER_STATUSES,
    PAYMENT_METHODS,
)
from tablewright.materializations.checks import violations_table_name, store_checks
from tablewright.operators.checks import (
    AcceptedValues,
    Check,
    Fresh,
    Never,
    NotNull,
    Reader,
    Relationships,
    Thresholds,
    Unique,
    find_violations_by_column,
    run_checks,
)
from tablewright.operators.joins import lookup
from tablewright.operators.rows import union_with_label
from tablewright.sources.tables import read_table
from tablewright.warehouse import Warehouse

REFUND_THRESHOLDS = {
    "default": Thresholds(),
    "tolerant": Thresholds(warn_if="> 10", error_if="> 1000"),
    "limited": Thresholds(warn_if="> 10", error_if="> 100", limit=100),
    "weighted": Thresholds("-sum(amount)", warn_if="> 0", error_if="> 1000000"),
}

ACCOUNT_CHECKS = (
    Unique("raw_users", "id"),
    Relationships("raw_users", "id", to="raw_customers", field="id"),
    NotNull("raw_users", "updated_at"),
    NotNull("emails", "email", severity="warn"),
    Unique("raw_users", "email", severity="warn"),
    AcceptedValues("raw_users", "gender", GENDERS, severity="warn"),
)

PAYMENT_CHECKS = (
    NotNull("raw_payments", "amount", keep_offenders=True),
    Never(
        "raw_payments",
        "amount = 0",
        name="zero_amount",
        severity="warn",
        keep_offenders=True,
    ),
    Relationships(
        "raw_payments", "order_id", to="raw_orders", field="id", keep_offenders=True
    ),
)


def repeated_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate IDs and emails with their occurrence counts."""
    checks = [
        Unique("raw_customers", "id"),
        Unique("raw_orders", "id"),
        Unique("raw_payments", "id"),
        Unique("raw_users", "email"),
    ]
    return _find_invalid_values(checks, _create_raw_table_reader(spark, data_dir))


def unlisted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statuses and payment methods outside the accepted values, with occurrence counts."""
    checks = [
        AcceptedValues("raw_orders", "status", ORDER_STATUSES),
        AcceptedValues("order_updates", "status", ORDER_STATUSES),
        AcceptedValues("raw_payments", "payment_method", PAYMENT_METHODS),
    ]
    return _find_invalid_values(checks, _create_raw_table_reader(spark, data_dir))


def orders_with_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order for each required column that is null."""
    required_columns = ["id", "user_id", "order_date", "status"]
    orders = read_table(spark, data_dir, "raw_orders").select(required_columns)
    return find_violations_by_column(
        orders, [NotNull("raw_orders", name) for name in required_columns]
    )


def orphaned_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that reference missing customers and payments that reference missing orders."""
    reader = _create_raw_table_reader(spark, data_dir)
    checks = [
        Relationships("raw_orders", "user_id", to="raw_customers", field="id"),
        Relationships("raw_payments", "order_id", to="raw_orders", field="id"),
    ]
    orphans = {
        _format_check_label(check): check.offenders(reader).select("id", check.column)
        for check in checks
    }
    renamed = {
        label: df.toDF("child_id", "missing_key") for label, df in orphans.items()
    }
    return union_with_label("tested", renamed)


def unpaid_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find completed but unpaid orders using a custom check on an ephemeral model."""
    payments = read_table(spark, data_dir, "raw_payments")
    payment_totals = payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"), F.sum("amount").alias("paid_cents")
    )
    orders = read_table(spark, data_dir, "raw_orders").withColumnRenamed(
        "id", "order_id"
    )
    completed_orders = orders.filter("status = 'completed'")
    model_df = lookup(completed_orders, payment_totals, "order_id").fillna(
        {"payment_count": 0}
    )
    unpaid_orders = Never("completed_orders", "coalesce(paid_cents, 0) <= 0").offenders(
        lambda _: model_df
    )
    return unpaid_orders.select("order_id", "user_id", "payment_count", "paid_cents")


def refund_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate thresholds on refund count, capped count and value, and the sum of null amounts."""
    checks = [
        Never("raw_payments", "amount < 0", name=name, thresholds=thresholds)
        for name, thresholds in REFUND_THRESHOLDS.items()
    ]
    checks.append(
        NotNull(
            "raw_payments",
            "amount",
            name="null_measure",
            thresholds=Thresholds("sum(amount)"),
        )
    )
    report = run_checks(checks, _create_raw_table_reader(spark, data_dir))
    return report.select("test_name", "failures", "should_warn", "should_error")


def account_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the live accounts. ID and timestamp violations are errors; the rest are warnings."""
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ("raw_users", "raw_customers")
    }
    tables["emails"] = tables["raw_users"].select("email").distinct()
    full_test_name = F.concat_ws("_", "column_name", "test_name").alias("test_name")
    report = run_checks(ACCOUNT_CHECKS, tables.get)
    return report.select(full_test_name, "severity", "failures", "verdict")


def kept_payment_offenders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Validate payments and store each check's violations in a table for remediation."""
    warehouse = warehouse or Warehouse.scratch(spark)
    store_checks(warehouse, PAYMENT_CHECKS, _create_raw_table_reader(spark, data_dir))
    violations = {
        check.test_name: warehouse[violations_table_name(check)].read()
        for check in PAYMENT_CHECKS
    }
    return union_with_label("test_name", violations)


def freshness_verdicts(
    spark: SparkSession, data_dir: str, at: str = EXPORTED_AT
) -> DataFrame:
    """Check source freshness to detect stale data before any model is built on it."""
    checks = [
        Fresh("raw_orders", "updated_at", timedelta(days=1), at),
        Fresh("raw_users", "updated_at", timedelta(days=7), at),
        Fresh("people", "created_at", timedelta(days=1), at, severity="warn"),
        Fresh("user_extracts", "extracted_at", timedelta(days=92), at, severity="warn"),
    ]
    report = run_checks(checks, _create_raw_table_reader(spark, data_dir))
    return report.selectExpr(
        "model_name AS source_name", "column_name", "severity", "verdict"
    )


def _create_raw_table_reader(spark: SparkSession, data_dir: str) -> Reader:
    return functools.cache(functools.partial(read_table, spark, data_dir))


def _format_check_label(check: Check) -> str:
    return f"{check.model}.{check.column_name}"


def _find_invalid_values(checks: list[Check], reader: Reader) -> DataFrame:
    violations = {
        _format_check_label(check): check.offenders(reader).select(
            F.col(check.column_name).cast("string").alias("bad_value"), "n_records"
        )
        for check in checks
    }
    return union_with_label("tested", violations)
