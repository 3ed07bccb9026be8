"""Schema evolution for tables that already contain data.

The change feed's schema has drifted from the order export: it drops ``note``, widens ``item_count``
and adds ``channel`` and ``shipping``. A load can ignore the drift, reject the batch, append the new
columns or sync all columns.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.errors import SchemaChangeError
from tablewright.functions.types import as_varchar, get_declared_type
from tablewright.jobs.conventions import ORDER_MONTH_PARTITION
from tablewright.jobs.loads.incremental import bootstrap_from_export
from tablewright.materializations.incremental import (
    Incremental,
    alter_column_type,
    load_incremental,
)
from tablewright.operators.rows import create_single_row, union_by_name
from tablewright.sources.batches import pending_batches
from tablewright.sources.tables import read_table
from tablewright.warehouse import Relation, Warehouse

ENFORCED_COLUMNS = ("id", "user_id", "order_date", "status")
MIN_GENDER_WIDTH = 10

log = logging.getLogger(__name__)


def load_ignoring_drift(
    warehouse: Warehouse, data_dir: str, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Replace orders by id, keeping the table's schema stable for downstream consumers.

    Extra columns are dropped. A batch with a missing column is rejected; later batches still run.
    """
    target = warehouse["steady_orders"]
    config = Incremental(
        key="id",
        on_schema_change="ignore",
        partition_by=ORDER_MONTH_PARTITION,
        repeatable=True,
    )
    bootstrap_from_export(target, data_dir, (*ENFORCED_COLUMNS, "coupon_codes"), config)
    for batch_name, batch in batches.items():
        _try_load_batch(target, batch_name, batch, config)
    return target.read()


def load_rejecting_drift(
    warehouse: Warehouse, data_dir: str, batches: Mapping[str, DataFrame]
) -> DataFrame:
    """Append only batches whose columns exactly match the table's, and report each attempt."""
    target = warehouse["guarded_orders"]
    config = Incremental(on_schema_change="fail", partition_by=ORDER_MONTH_PARTITION)
    bootstrap_from_export(target, data_dir, ENFORCED_COLUMNS, config)
    attempts = []
    for batch_name, batch in batches.items():
        mismatched_column = _try_load_batch(target, batch_name, batch, config)
        attempts.append(
            create_single_row(
                warehouse.spark,
                attempt=batch_name,
                outcome="refused" if mismatched_column else "loaded",
                differing_column=F.lit(mismatched_column).cast("string"),
                target_rows=F.lit(target.read().count()).cast("bigint"),
            )
        )
    return warehouse["load_attempts"].store(union_by_name(attempts))


def load_with_new_columns(
    warehouse: Warehouse, data_dir: str, batch: DataFrame
) -> DataFrame:
    """Load a batch, adding ``channel`` and the ``shipping`` struct while retaining ``note``.

    Returns the stored orders with ``shipping`` flattened to a carrier and a parcel count.
    """
    target = warehouse["extended_orders"]
    config = Incremental(
        key="id", on_schema_change="append_new_columns", repeatable=True
    )
    bootstrap_from_export(target, data_dir, ("id", "status", "note"), config)
    load_incremental(target, batch, config)
    parcel_count = F.array_size("shipping.parcel_grams").alias("parcel_count")
    return target.read().select(
        "id", "status", "note", "channel", "shipping.carrier", parcel_count
    )


def orders_in_feed_schema(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Sync the order table's schema to the feed: drop one column, widen one and add one."""
    target = (warehouse or Warehouse.scratch(spark))["synced_orders"]
    config = Incremental(key="id", on_schema_change="sync_all_columns", repeatable=True)
    bootstrap_from_export(
        target, data_dir, ("id", "status", "item_count", "note"), config
    )
    updates = read_table(spark, data_dir, "order_updates")
    load_incremental(
        target, updates.select("id", "status", "item_count", "channel"), config
    )
    return target.read()


def retyped_payments(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the payments, then alter ``order_id`` to text and ``amount`` to decimal."""
    payments = (warehouse or Warehouse.scratch(spark))["retyped_payments"]
    payments.store(read_table(spark, data_dir, "raw_payments"))
    alter_column_type(payments, "order_id", "text")
    alter_column_type(payments, "amount", "numeric")
    return payments.read()


def users_with_widened_gender(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Append new accounts, widening the ``VARCHAR`` gender column to fit each extract."""
    target = (warehouse or Warehouse.scratch(spark))["bounded_users"]
    extracts = read_table(spark, data_dir, "user_extracts").select(
        "id", "email", "gender", "extracted_at"
    )
    config = Incremental(high_water_mark="id")
    required_width = F.greatest(F.max(F.length("gender")), F.lit(MIN_GENDER_WIDTH))
    for extract in pending_batches(extracts, "extracted_at", target):
        (width,) = extract.rows.agg(required_width).first()
        batch = extract.rows.select("id", "email", as_varchar("gender", width))
        load_incremental(target, batch, config, properties=extract.progress)
    users = target.read()
    return users.withColumn(
        "gender_width", F.lit(get_declared_type(users.schema["gender"]).length)
    )


def _try_load_batch(
    target: Relation, batch_name: str, batch: DataFrame, config: Incremental
) -> str | None:
    """Load the batch. If its schema is rejected, log it and return the first mismatched column."""
    try:
        load_incremental(target, batch, config)
    except SchemaChangeError as error:
        log.warning("%s refused the batch %r: %s", target.name, batch_name, error)
        return error.columns[0].lower()
    return None
