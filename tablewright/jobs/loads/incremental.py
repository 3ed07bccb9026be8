"""Incremental loads that keep order and account tables up to date from change batches.

An order table is bootstrapped from the ``raw_orders`` export with a null ``batch_no``. Batches of
``order_updates`` are then loaded in ascending order, and the job returns the stored table. The
change feed can contain null or repeated ids, late-arriving rows and duplicate deliveries. Each job
handles these differently, from appending every row to keeping only the latest state of each order.
"""

from collections.abc import Sequence
from dataclasses import replace
from datetime import timedelta
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.conventions import (
    ORDER_MONTH_PARTITION,
    UPDATE_MONTH_PARTITION,
    CHANGE_ORDERING_COLUMNS,
    ORDER_STATUSES,
    RETURN_STATUSES,
)
from tablewright.materializations.audited import QualityGate, load_audited
from tablewright.materializations.backfill import backfill
from tablewright.materializations.incremental import Incremental, load_incremental
from tablewright.materializations.summaries import Summary
from tablewright.names import as_names
from tablewright.operators.rows import union_with_label
from tablewright.plans import Model, Project, Source, build
from tablewright.sources.batches import pending_batches
from tablewright.sources.tables import read_table
from tablewright.warehouse import Relation, Warehouse
from tablewright.warehouse.relation import Transform

ORDER_COLUMNS = ("id", "user_id", "order_date", "status", "updated_at", "batch_no")
MERGED_COLUMNS = (
    "id",
    "user_id",
    "order_date",
    "status",
    "coupon_codes",
    "updated_at",
    "batch_no",
)
RECEIPT_COLUMNS = ("store_code", "receipt_no", "id", "status", "updated_at", "batch_no")

QUOTED_PAYMENTS_SQL = (
    "SELECT `col_A`, `Order`, `Pay Method`, `col_B` FROM {legacy_payments}"
)

BACKFILL_RUNS = 6
MAX_FAILURE_RATE = Fraction(5, 100)


def load_batches(
    target: Relation, feed: DataFrame, batch_column: str, config: Incremental
) -> DataFrame:
    """Incrementally load each pending batch of a stored feed into the target."""
    config = replace(config, repeatable=True)
    for batch in pending_batches(feed, batch_column, target):
        load_incremental(target, batch.rows, config, properties=batch.progress)
    return target.read()


def bootstrap_from_export(
    target: Relation, data_dir: str, columns: Sequence[str], config: Incremental
) -> None:
    """Create a missing order table from the export, partitioned and sorted for later loads."""
    if target.recover() is None:
        orders = _read_order_export(target.spark, data_dir).select(*columns)
        target.store(orders, config.partition_by, order_by=config.key)


def appended_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append every change to the order export. Columns are matched by name, not by position."""
    target = (warehouse or Warehouse.scratch(spark))["appended_orders"]
    config = Incremental(strategy="append")
    bootstrap_from_export(target, data_dir, ORDER_COLUMNS, config)
    updates = read_table(spark, data_dir, "order_updates").select(
        *reversed(ORDER_COLUMNS)
    )
    return load_batches(target, updates, "batch_no", config)


def orders_past_high_water_mark(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append only changes past the high-water mark. Late-arriving rows are never loaded."""
    config = Incremental(high_water_mark="updated_at", fill_when_empty=False)
    return _load_orders(spark, data_dir, warehouse, "newer_orders", config)


def orders_replaced_by_id(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Delete and insert by order id, keeping all rows from the latest batch containing each id."""
    config = Incremental(
        key="id", strategy="delete+insert", partition_by=ORDER_MONTH_PARTITION
    )
    return _load_orders(spark, data_dir, warehouse, "orders_by_id", config)


def orders_replaced_by_receipt(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace orders by their composite natural key of store code and receipt number."""
    config = Incremental(
        key=("store_code", "receipt_no"), partition_by=UPDATE_MONTH_PARTITION
    )
    return _load_orders(
        spark, data_dir, warehouse, "orders_by_receipt", config, RECEIPT_COLUMNS
    )


def orders_replaced_by_customer(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Keep the rows from each customer's latest batch, treating null user ids as a single key."""
    config = Incremental(key="user_id")
    return _load_orders(spark, data_dir, warehouse, "orders_by_customer", config)


def orders_replaced_within_window(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Replace only recent, non-returned orders; other orders keep both their old and new rows."""
    config = Incremental(
        key="id",
        predicates=("order_date >= DATE '2025-06-01'", "status != 'returned'"),
        partition_by=ORDER_MONTH_PARTITION,
    )
    return _load_orders(spark, data_dir, warehouse, "windowed_orders", config)


def merged_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the latest change per order from each batch."""
    config = Incremental(
        key="id",
        strategy="merge",
        latest_by=CHANGE_ORDERING_COLUMNS,
        partition_by=ORDER_MONTH_PARTITION,
    )
    return _load_orders(
        spark, data_dir, warehouse, "merged_orders", config, MERGED_COLUMNS
    )


def merged_orders_with_fixed_origin(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert changes without updating ``user_id`` or ``order_date`` on existing orders."""
    config = Incremental(
        key="id",
        strategy="merge",
        latest_by=CHANGE_ORDERING_COLUMNS,
        exclude_columns=("user_id", "order_date"),
        partition_by=ORDER_MONTH_PARTITION,
    )
    return _load_orders(
        spark, data_dir, warehouse, "fixed_origin_orders", config, MERGED_COLUMNS
    )


def orders_with_late_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load changes with a seven-day lookback, never replacing an order with an older version."""
    target = (warehouse or Warehouse.scratch(spark))["lookback_orders"]
    config = Incremental(
        key="id",
        high_water_mark="updated_at",
        lookback=timedelta(days=7),
        fill_when_empty=False,
        latest_by=CHANGE_ORDERING_COLUMNS,
        never_older_by="updated_at",
        partition_by=ORDER_MONTH_PARTITION,
    )
    bootstrap_from_export(target, data_dir, ORDER_COLUMNS, config)
    updates = _changes(spark, data_dir, ORDER_COLUMNS, config).filter("id IS NOT NULL")
    return load_batches(target, updates, "batch_no", config)


def orders_with_months_replaced(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Overwrite the monthly partitions that have changes, leaving other partitions untouched."""
    target = (warehouse or Warehouse.scratch(spark))["monthly_orders"]
    config = Incremental(strategy="insert_overwrite", partition_by="order_month")
    columns = ["order_month", "id", "user_id", "order_date", "status", "batch_no"]
    initial_batches = [] if target.recover() else [_read_order_export(spark, data_dir)]
    for batch in (*initial_batches, read_table(spark, data_dir, "order_updates")):
        with_month = batch.withColumn("order_month", F.trunc("order_date", "month"))
        load_incremental(target, with_month.select(columns), config)
    return target.read().select(columns)


def keyed_and_keyless_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Build an append-only change log and a table keyed by order id, without bootstrapping."""
    warehouse = warehouse or Warehouse.scratch(spark)
    changes = read_table(spark, data_dir, "order_updates").select(
        "change_id", "batch_no", "id", "user_id", "status", "updated_at"
    )
    configs = {
        "keyless": Incremental(),
        "keyed": Incremental(key="id", partition_by=UPDATE_MONTH_PARTITION),
    }
    tables = {
        name: load_batches(warehouse[f"{name}_changes"], changes, "batch_no", config)
        for name, config in configs.items()
    }
    return union_with_label("model_name", tables)


def fully_refreshed_orders(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load by high-water mark, then fully refresh to pick up late rows and add ``is_return``."""
    target = (warehouse or Warehouse.scratch(spark))["refreshed_orders"]
    config = Incremental(high_water_mark="updated_at")
    orders, updates = (
        read_table(spark, data_dir, name).select(
            "id", "user_id", "status", "updated_at"
        )
        for name in ("raw_orders", "order_updates")
    )
    load_incremental(target, orders, config, full_refresh=True)
    load_incremental(target, updates, config)
    flagged = orders.union(updates).withColumn(
        "is_return", F.col("status").isin(*RETURN_STATUSES)
    )
    load_incremental(target, flagged, config, full_refresh=True)
    return target.read()


def synced_users(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Upsert the accounts in each full extract that were updated after the high-water mark."""
    target = (warehouse or Warehouse.scratch(spark))["synced_users"]
    config = Incremental(key="id", high_water_mark="updated_at")
    extracts = read_table(spark, data_dir, "user_extracts")
    return load_batches(target, extracts, "extracted_at", config)


def contacts_by_email(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """For each trimmed, lowercased email, keep the rows from the latest extract containing it.

    The key is an expression, so the stored addresses keep their original formatting.
    """
    target = (warehouse or Warehouse.scratch(spark))["contacts"]
    extracts = read_table(spark, data_dir, "user_extracts").select(
        "id", "extracted_at", "first_name", "last_name", "email", "updated_at"
    )
    return load_batches(
        target, extracts, "extracted_at", Incremental(key="lower(trim(email))")
    )


def daily_order_summary(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Count orders and customers by day and status, recomputing only the affected days."""
    warehouse = warehouse or Warehouse.scratch(spark)
    summary = Summary(
        warehouse["daily_orders"],
        warehouse["dated_orders"],
        "order_date",
        lambda orders, _: orders.groupBy("order_date", "status").agg(
            F.count("*").alias("order_count"),
            F.count_distinct("user_id").alias("customer_count"),
        ),
    )
    columns = ("id", "user_id", "order_date", "status")
    config = Incremental(
        key="id", latest_by=CHANGE_ORDERING_COLUMNS, partition_by=ORDER_MONTH_PARTITION
    )
    if summary.table.recover() is None:
        bootstrap_from_export(summary.detail, data_dir, columns, config)
        summary.rebuild()
    updates = _changes(spark, data_dir, columns, config).filter("id IS NOT NULL")
    for batch in pending_batches(updates, "batch_no", summary.table):
        summary.load(batch.rows, config, batch.progress)
    return summary.table.read()


def order_backfill_runs(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Backfill orders into a new table in about six runs of whole days, and return the run log."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = read_table(spark, data_dir, "raw_orders")
    target = warehouse["backfilled_orders"]
    run_log = warehouse["backfill_runs"]
    return backfill(
        target, run_log, orders, "order_date", BACKFILL_RUNS, ORDER_MONTH_PARTITION
    )


def gated_order_loads(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load batches, rejecting any in which over 5% of rows have a null id or an unknown status."""
    warehouse = warehouse or Warehouse.scratch(spark)
    target = warehouse["published_orders"]
    audit_log = warehouse["publish_ledger"]
    columns = ("id", "user_id", "status")
    config = Incremental(key="id", repeatable=True)
    bootstrap_from_export(target, data_dir, columns, config)
    gate = QualityGate(
        F.isnull("id") | ~F.col("status").isin(*ORDER_STATUSES), MAX_FAILURE_RATE
    )
    updates = _changes(spark, data_dir, columns, config)
    return load_audited(
        target, audit_log, updates, "batch_no", config, gate
    ).selectExpr(
        "batch_no", "batch_rows", "failures", "verdict", "rows_after AS target_rows"
    )


def load_orders_with_audit(
    warehouse: Warehouse, data_dir: str, prepare: Transform | None = None
) -> DataFrame:
    """Replace orders by id and report row counts per load. Safe to rerun after an interruption.

    ``prepare`` is applied to the rows of each batch as it is loaded.
    """
    target = warehouse["audited_orders"]
    audit_log = warehouse["load_ledger"]
    columns = ("id", "user_id", "status", "updated_at")
    config = Incremental(key="id", repeatable=True, partition_by=UPDATE_MONTH_PARTITION)
    bootstrap_from_export(target, data_dir, columns, config)
    updates = _changes(warehouse.spark, data_dir, columns, config)
    return load_audited(
        target, audit_log, updates, "batch_no", config, prepare=prepare
    ).select("batch_no", "rows_before", "rows_deleted", "rows_inserted", "rows_after")


def reload_legacy_payments(
    warehouse: Warehouse, payments: DataFrame, num_runs: int
) -> DataFrame:
    """Store payments whose column names need quoting, and run a keyed model over them repeatedly.

    Both tables preserve case and spaces in column names. Returns the model with snake_case columns.
    """
    source = warehouse["legacy_payments"]
    source.store(payments)
    model = Model(
        "quoted_payments",
        QUOTED_PAYMENTS_SQL,
        Incremental(key="col_A", repeatable=True),
    )
    project = Project([Source(source.name, table=source.sql_name), model])
    for _ in range(num_runs):
        build(project, warehouse).raise_on_failure()
    return (
        warehouse[model.name].read().toDF("col_a", "order_ref", "pay_method", "col_b")
    )


def _read_order_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the order export, with a null ``batch_no`` because it predates all batches."""
    return read_table(spark, data_dir, "raw_orders").withColumn(
        "batch_no", F.lit(None).cast("int")
    )


def _changes(
    spark: SparkSession, data_dir: str, columns: Sequence[str], config: Incremental
) -> DataFrame:
    """Read the given columns from the change feed, plus the ordering columns and ``batch_no``."""
    required_columns = dict.fromkeys(
        [*columns, *as_names(config.latest_by), "batch_no"]
    )
    return read_table(spark, data_dir, "order_updates").select(*required_columns)


def _load_orders(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None,
    table_name: str,
    config: Incremental,
    columns: Sequence[str] = ORDER_COLUMNS,
) -> DataFrame:
    target = (warehouse or Warehouse.scratch(spark))[table_name]
    bootstrap_from_export(target, data_dir, columns, config)
    return load_batches(
        target, _changes(spark, data_dir, columns, config), "batch_no", config
    )
