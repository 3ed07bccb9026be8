"""SCD Type 2 history tables for accounts and order statuses.

The sources only hold current state, so these jobs retain previous versions for point-in-time
reporting. Each ``extracted_at`` in ``user_extracts`` is one snapshot run, processed in time order,
and jobs return one row per stored version. The application does not always bump ``updated_at``
when an account changes, so some snapshots detect changes by comparing column values instead.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import start_of_day, timestamp_literal
from tablewright.functions.hashing import surrogate_key
from tablewright.jobs.conventions import EXPORTED_AT
from tablewright.materializations.incremental import Incremental, load_incremental
from tablewright.materializations.snapshots import Snapshot, take_snapshot
from tablewright.names import exclude_names
from tablewright.operators.checks import NoOverlap
from tablewright.operators.metrics import fill_calendar, running_total
from tablewright.operators.rows import latest_per_key
from tablewright.operators.snapshots import (
    CHANGE_TYPE,
    HISTORY_COLUMNS,
    UPDATED_AT,
    VALID_FROM,
    VALID_TO,
    VERSION_ID,
    apply_changes,
    as_of,
    compute_change_set,
    build_new_versions,
)
from tablewright.sources.batches import pending_batches
from tablewright.sources.tables import read_table
from tablewright.warehouse import Relation, Warehouse, monthly

ACCOUNT_DETAIL_COLUMNS = ("first_name", "last_name", "email", "gender", "ip_address")

# The source account table enforces its primary key, so key validation can be skipped.
TIMESTAMP_SNAPSHOT = Snapshot(
    "id", updated_at="updated_at", verify_key=False, repeatable=True
)
TIMESTAMP_SNAPSHOT_WITH_DELETES = replace(TIMESTAMP_SNAPSHOT, hard_deletes=True)

# Receipts are keyed by store and receipt number. A null updated_at falls back to the order date.
RECEIPT_KEY = "coalesce(store_code, 'online') || '-' || string(receipt_no)"
RECEIPT_TIME = "coalesce(updated_at, CAST(order_date AS TIMESTAMP_NTZ))"


def snapshot_extracts(
    history: Relation, extracts: DataFrame, columns: Sequence[str], config: Snapshot
) -> DataFrame:
    """Snapshot the given columns of each unprocessed extract, in chronological order."""
    config = replace(
        config, partition_by=monthly(VALID_TO), verify_key=False, repeatable=True
    )
    projected_df = extracts.select(
        "id", "extracted_at", *exclude_names(columns, "extracted_at")
    )
    for extract in pending_batches(projected_df, "extracted_at", history):
        source_df = extract.rows.select("id", *columns)
        take_snapshot(
            history, source_df, config, extract.value, properties=extract.progress
        )
    return history.read()


def first_account_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Take the initial snapshot of the live accounts, each valid from its update timestamp."""
    history = (warehouse or Warehouse.scratch(spark))["live_account_history"]
    take_snapshot(history, read_table(spark, data_dir, "raw_users"), TIMESTAMP_SNAPSHOT)
    return history.read()


def account_version_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the version id that links each extracted row to its history record."""
    version_id = surrogate_key("id", "updated_at").alias(VERSION_ID)
    return read_table(spark, data_dir, "user_extracts").select(
        "id", "extracted_at", version_id
    )


def account_history_by_update_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert a new version whenever an account's update timestamp advances."""
    columns = ("extracted_at", *ACCOUNT_DETAIL_COLUMNS, "updated_at")
    history = _build_history(
        spark, data_dir, warehouse, "timed_account_history", columns, TIMESTAMP_SNAPSHOT
    )
    return history.drop("updated_at", UPDATED_AT)


def account_history_with_deletes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Snapshot accounts by update timestamp, handling hard deletes and reinserted accounts."""
    columns = ("extracted_at", "email", "gender", "updated_at")
    config = TIMESTAMP_SNAPSHOT_WITH_DELETES
    history = _build_history(
        spark, data_dir, warehouse, "present_account_history", columns, config
    )
    return history.drop("updated_at", VERSION_ID, UPDATED_AT)


def contact_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Insert a new version when email or gender changes, regardless of the update timestamp."""
    config = Snapshot("id", check=("email", "gender"))
    history = _build_history(
        spark, data_dir, warehouse, "contact_history", ACCOUNT_DETAIL_COLUMNS, config
    )
    return history.select(
        "id", VALID_FROM, *ACCOUNT_DETAIL_COLUMNS, VERSION_ID, VALID_TO
    )


def complete_account_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track all column changes and hard deletes, so any extract can be reconstructed."""
    columns = (*ACCOUNT_DETAIL_COLUMNS, "updated_at")
    config = Snapshot("id", check="all", hard_deletes=True)
    history = _build_history(
        spark, data_dir, warehouse, "complete_account_history", columns, config
    )
    return history.select("id", VALID_FROM, *columns, VALID_TO)


def snapshot_evolving_extracts(
    warehouse: Warehouse, batches: Sequence[DataFrame]
) -> DataFrame:
    """Snapshot batches of extracts with schema evolution, comparing all columns for changes.

    New columns are added to the history table, and the first run with a new column inserts a new
    version for every id in that run. The result has the last batch's columns even if it is empty.
    """
    history = warehouse["growing_account_history"]
    config = Snapshot("id", check="all")
    for extracts in batches:
        columns = exclude_names(extracts.columns, ("id", "extracted_at"))
        snapshot_extracts(history, extracts, columns, config)
    versions = history.read().unionByName(
        batches[-1].limit(0), allowMissingColumns=True
    )
    detail_columns = exclude_names(
        versions.columns, ("id", "extracted_at", *HISTORY_COLUMNS)
    )
    return versions.select("id", VALID_FROM, *detail_columns, VALID_TO)


def overlapping_account_versions(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Find overlapping validity intervals in the account history that tracks hard deletes.

    Overlaps occur when an account is reinserted with an update timestamp from before its deletion
    was detected. They make a point-in-time lookup match more than one version.
    """
    history = account_history_with_deletes(spark, data_dir, warehouse)
    return NoOverlap("present_account_history", "id").offenders(lambda _: history)


def orders_with_email_at_the_time(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Join each order to the customer's email as of the start of the order date."""
    config = Snapshot("id", check="email", hard_deletes=True)
    history = _build_history(
        spark, data_dir, warehouse, "email_history", ["email"], config
    )
    emails = history.select(F.col("id").alias("user_id"), "email", VALID_FROM, VALID_TO)
    orders = read_table(spark, data_dir, "raw_orders")
    order_dates = orders.select(F.col("id").alias("order_id"), "user_id", "order_date")
    return as_of(order_dates, emails, "user_id", start_of_day("order_date")).drop(
        VALID_TO
    )


def pending_account_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the change set between the live accounts and their latest extracted versions."""
    changes = _compute_live_changes(
        spark, data_dir, _get_latest_extracted_versions(spark, data_dir)
    )
    return changes.select("id", CHANGE_TYPE, "email", VERSION_ID, VALID_FROM, VALID_TO)


def history_after_pending_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Save the pending account changes for review, then close old versions and insert new ones."""
    warehouse = warehouse or Warehouse.scratch(spark)
    table = warehouse["reviewed_account_history"]
    history = table.store(_get_latest_extracted_versions(spark, data_dir))
    changes = warehouse["account_changes"].store(
        _compute_live_changes(spark, data_dir, history)
    )
    updated_history = table.store(apply_changes(history, changes, "id"))
    return updated_history.select("id", "email", VERSION_ID, VALID_FROM, VALID_TO)


def order_status_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Track each order's time in each status, from the initial export and incremental batches.

    Rows with a null ``id`` or ``updated_at`` cannot be versioned and are quarantined in
    ``order_status_set_aside``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    history = warehouse["order_status_history"]
    quarantine = warehouse["order_status_set_aside"]
    columns = ["id", "status", "updated_at"]
    is_valid = F.isnotnull("id") & F.isnotnull("updated_at")
    initial_orders = read_table(spark, data_dir, "raw_orders").select(columns)
    updates = read_table(spark, data_dir, "order_updates").select(*columns, "batch_no")
    config = Snapshot(
        "id",
        updated_at="updated_at",
        check="status",
        partition_by=monthly(VALID_FROM),
        changes_only=True,
        verify_key=False,
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        return latest_per_key(
            df.filter(is_valid).select(columns), "id", ("updated_at", "status")
        )

    if history.recover() is None:
        quarantine.store(
            initial_orders.filter(~is_valid).withColumn(
                "batch_no", F.lit(None).cast("int")
            )
        )
        take_snapshot(history, get_latest_records(initial_orders), config)
    quarantine_config = Incremental(key="batch_no", repeatable=True)
    load_incremental(quarantine, updates.filter(~is_valid), quarantine_config)
    for batch in pending_batches(updates, "batch_no", history):
        take_snapshot(
            history, get_latest_records(batch.rows), config, properties=batch.progress
        )
    seconds_in_status = F.expr(
        f"({VALID_TO} - {VALID_FROM}) DIV INTERVAL 1 SECOND AS seconds_in_status"
    )
    return history.read().select(
        "id", VALID_FROM, "status", VALID_TO, seconds_in_status
    )


def daily_order_backlog(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Materialize daily counts of orders entering, exiting and remaining in each status.

    Versions are counted only on their start and end dates rather than exploded to one row per day.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    transitions = order_status_history(spark, data_dir, warehouse).selectExpr(
        "status",
        f"stack(2, {VALID_FROM}, 1, 0, {VALID_TO}, 0, 1) AS (moment, enters, exits)",
    )
    daily_counts = (
        transitions.filter("moment IS NOT NULL")
        .groupBy(F.to_date("moment").alias("metric_day"), "status")
        .agg(F.sum("enters").alias("entered"), F.sum("exits").alias("exited"))
    )
    mart = warehouse["daily_order_backlog"]
    metrics = ("entered", "exited")
    cumulative_entered, cumulative_exited = (
        running_total(metric, "metric_day", "status") for metric in metrics
    )
    with mart.staged(daily_counts) as staged_counts:
        gap_filled_counts = fill_calendar(
            staged_counts, "metric_day", "status", metrics
        )
        order_count = (cumulative_entered - cumulative_exited).alias("order_count")
        return mart.store(
            gap_filled_counts.select("metric_day", "status", *metrics, order_count)
        )


def receipt_history(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build in-store and online receipt history from the initial export and incremental batches.

    The key and timestamp are derived expressions. Rows where either is null are dropped.
    """
    history = (warehouse or Warehouse.scratch(spark))["receipt_history"]
    columns = ["store_code", "receipt_no", "order_date", "updated_at", "status"]
    config = Snapshot(
        RECEIPT_KEY,
        updated_at=RECEIPT_TIME,
        partition_by=monthly(VALID_FROM),
        changes_only=True,
        verify_key=False,
    )

    def get_latest_records(df: DataFrame) -> DataFrame:
        keyed_df = df.selectExpr(
            *columns, f"{RECEIPT_KEY} AS key", f"{RECEIPT_TIME} AS time"
        )
        valid_df = keyed_df.filter("key IS NOT NULL AND time IS NOT NULL")
        return latest_per_key(valid_df, "key", ("time", "status")).select(columns)

    if history.recover() is None:
        take_snapshot(
            history,
            get_latest_records(read_table(spark, data_dir, "raw_orders")),
            config,
        )
    updates = read_table(spark, data_dir, "order_updates").select(*columns, "batch_no")
    for batch in pending_batches(updates, "batch_no", history):
        take_snapshot(
            history, get_latest_records(batch.rows), config, properties=batch.progress
        )
    return history.read().selectExpr(
        f"{RECEIPT_KEY} AS receipt_key", VALID_FROM, "status", VALID_TO, VERSION_ID
    )


def _build_history(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    table_name: str,
    columns: Sequence[str],
    config: Snapshot,
) -> DataFrame:
    history = (warehouse or Warehouse.scratch(spark))[table_name]
    return snapshot_extracts(
        history, read_table(spark, data_dir, "user_extracts"), columns, config
    )


def _get_latest_extracted_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    extracts = read_table(spark, data_dir, "user_extracts")
    account_records = extracts.select("id", "email", "updated_at", "extracted_at")
    latest_records = latest_per_key(account_records, "id", "extracted_at").drop(
        "extracted_at"
    )
    return build_new_versions(
        latest_records, TIMESTAMP_SNAPSHOT, timestamp_literal(EXPORTED_AT)
    )


def _compute_live_changes(
    spark: SparkSession, data_dir: str, history: DataFrame
) -> DataFrame:
    live_accounts = read_table(spark, data_dir, "raw_users").select(
        "id", "email", "updated_at"
    )
    return compute_change_set(
        live_accounts,
        history,
        TIMESTAMP_SNAPSHOT_WITH_DELETES,
        timestamp_literal(EXPORTED_AT),
    )
