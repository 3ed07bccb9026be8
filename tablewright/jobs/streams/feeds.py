"""Streaming jobs over the change feed, user extracts and payments.

Each job processes all available data and stops. A rerun in the same warehouse resumes from there.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.conventions import (
    ORDER_MONTH_PARTITION,
    UPDATE_MONTH_PARTITION,
    CHANGE_ORDERING_COLUMNS,
    PAYMENT_METHODS,
    RETURN_STATUSES,
)
from tablewright.operators.checks import AcceptedValues
from tablewright.operators.joins import lookup, semi_join_batch
from tablewright.operators.snapshots import VALID_FROM, VALID_TO
from tablewright.sources.tables import read_table, stream_table
from tablewright.streaming.sinks import (
    AccumulateCounters,
    AppendOnce,
    UpsertLatest,
    RecomputeGroups,
    catch_up,
    track_history,
)
from tablewright.warehouse import Warehouse, monthly


def landed_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append each change exactly once, deduplicating redeliveries however late they arrive."""
    target = (warehouse or Warehouse.scratch(spark))["landed_changes"]
    changes = stream_table(spark, data_dir, "order_updates").select(
        "change_id", "batch_no", "id", "user_id", "status", "updated_at"
    )
    return catch_up(changes, target, AppendOnce("change_id", UPDATE_MONTH_PARTITION))


def latest_order_states(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert each order's latest state. A late-arriving change never overwrites a newer one."""
    target = (warehouse or Warehouse.scratch(spark))["latest_order_states"]
    changes = stream_table(spark, data_dir, "order_updates").select(
        "id",
        "user_id",
        "order_date",
        "status",
        "coupon_codes",
        "updated_at",
        "change_id",
    )
    return catch_up(
        changes,
        target,
        UpsertLatest("id", CHANGE_ORDERING_COLUMNS, "change_id", ORDER_MONTH_PARTITION),
    )


def daily_change_metrics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count changes and returns by event date and channel, including late-arriving changes."""
    target = (warehouse or Warehouse.scratch(spark))["daily_change_metrics"]
    changes = (
        stream_table(spark, data_dir, "order_updates")
        .filter("updated_at IS NOT NULL")
        .select(
            "change_id",
            F.to_date("updated_at").alias("metric_day"),
            "channel",
            F.col("status").isin(*RETURN_STATUSES).alias("is_return"),
        )
    )

    def count_by_day(df: DataFrame) -> DataFrame:
        return df.groupBy("metric_day", "channel").agg(
            F.count("*").alias("change_count"),
            F.count_if("is_return").alias("return_count"),
        )

    sink = RecomputeGroups(
        AppendOnce("change_id", monthly("metric_day")), "metric_day", count_by_day
    )
    return catch_up(changes, target, sink)


def observed_contact_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Maintain SCD Type 2 history of emails and IP addresses. Records may arrive out of order."""
    target = (warehouse or Warehouse.scratch(spark))["observed_contact_history"]
    tracked_columns = ("email", "ip_address")
    extracts = stream_table(spark, data_dir, "user_extracts")
    observations = extracts.select("id", "extracted_at", *tracked_columns)
    history = catch_up(
        observations, target, track_history("id", "extracted_at", tracked_columns)
    )
    return history.select("id", VALID_FROM, *tracked_columns, VALID_TO)


def payment_fault_counters(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count incoming payments with a null ID, null amount or unknown order, by payment method."""
    target = (warehouse or Warehouse.scratch(spark))["payment_fault_counters"]
    orders = read_table(spark, data_dir, "raw_orders").selectExpr("id AS order_id")
    is_invalid_method = AcceptedValues(
        "raw_payments", "payment_method", PAYMENT_METHODS
    ).offends()

    def count_violations(payments: DataFrame) -> DataFrame:
        counts_by_order = payments.groupBy("payment_method", "order_id").agg(
            F.count("*").alias("row_count"),
            F.count_if(F.isnull("id")).alias("null_ids"),
            F.count_if(F.isnull("amount")).alias("null_amounts"),
        )
        matched_orders = semi_join_batch(orders, payments, "order_id").distinct()
        known_orders = matched_orders.withColumn("known", F.lit(True))
        is_orphan = F.isnotnull("order_id") & F.isnull("known")
        return (
            lookup(counts_by_order, known_orders, "order_id")
            .groupBy("payment_method", (~is_invalid_method).alias("is_accepted"))
            .agg(
                *[
                    F.sum(name).alias(name)
                    for name in ("row_count", "null_ids", "null_amounts")
                ],
                F.sum(F.when(is_orphan, F.col("row_count")).otherwise(0)).alias(
                    "orphans"
                ),
            )
        )

    sink = AccumulateCounters(("payment_method", "is_accepted"), count_violations)
    return catch_up(stream_table(spark, data_dir, "raw_payments"), target, sink)
