"""Jobs that materialize queries as tables, views, temporary tables or ephemeral models."""

import logging

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.jobs.conventions import UNSETTLED_STATUSES
from tablewright.materializations.incremental import Incremental
from tablewright.operators.rows import union_by_name
from tablewright.plans import Ephemeral, Model, Project, Source, Table, View, build
from tablewright.sources.tables import read_table, table_path
from tablewright.warehouse import Warehouse, monthly

log = logging.getLogger(__name__)


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the payment count, total and maximum amount per order id, including the null id."""
    return payments.groupBy("order_id").agg(
        F.count("*").alias("payment_count"),
        F.sum("amount").alias("total_cents"),
        F.max("amount").alias("largest_cents"),
    )


def rebuild_payment_table(
    warehouse: Warehouse, data_dir: str, replacement: DataFrame
) -> DataFrame:
    """Store the payments, overwrite them with order totals, then try to store ``replacement``.

    If ``replacement`` fails to evaluate, the error is logged and readers still see the totals.
    """
    table = warehouse["payments"]
    payments = read_table(warehouse.spark, data_dir, "raw_payments")
    table.store(payments)
    table.store(aggregate_payments_by_order(payments))
    try:
        table.store(replacement)
    except (PySparkException, Py4JJavaError) as error:
        log.error(
            "%s was not rebuilt: %s", table.name, str(error).strip().splitlines()[0]
        )
    return table.read()


def returned_orders_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the returned orders as a table whose schema is derived from the query."""
    table = (warehouse or Warehouse.scratch(spark))["returned_orders"]
    returned = read_table(spark, data_dir, "raw_orders").filter("status = 'returned'")
    df = returned.select("id", "user_id", "order_date", "item_count", "updated_at")
    return table.store(df, monthly("order_date"))


def unsettled_orders_view(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Redefine the orders view to select unsettled orders; it also reflects rows appended later."""
    warehouse = warehouse or Warehouse.scratch(spark)
    orders = warehouse["order_log"]
    view = warehouse["watched_orders"]
    columns = ["id", "user_id", "order_date", "status"]
    orders.store(read_table(spark, data_dir, "raw_orders").select(columns))
    view.store_view(f"SELECT * FROM {orders.sql_name}")
    view.store_view(f"""
        SELECT id AS order_id, user_id AS customer_id, order_date, status
        FROM {orders.sql_name}
        WHERE status IN {UNSETTLED_STATUSES}
        """)
    orders.append(read_table(spark, data_dir, "order_updates").select(columns))
    return view.read()


def accounts_by_mail_domain(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store account counts by email domain. The two ephemeral models are inlined, not stored."""
    project = Project(
        [
            Source("raw_users", table_path(data_dir, "raw_users")),
            Model(
                "reachable",
                "SELECT * FROM {raw_users} WHERE contains(email, '@')",
                Ephemeral(),
            ),
            Model(
                "domains",
                "SELECT split_part(email, '@', -1) AS mail_domain FROM {reachable}",
                Ephemeral(),
            ),
            Model(
                "domain_counts",
                "SELECT mail_domain, count(*) AS accounts FROM {domains} GROUP BY mail_domain",
            ),
        ]
    )
    result = build(project, warehouse or Warehouse.scratch(spark)).raise_on_failure()
    return result.read("domain_counts")


def status_counts_across_kinds(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Rebuild a model as view, table, view and incremental table, counting by status at each stage.

    Order updates are appended to the source after the table build, so that stage excludes them.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    source = warehouse["status_source"]
    model = warehouse["order_statuses"]
    source.store(read_table(spark, data_dir, "raw_orders").select("id", "status"))
    stage_counts = []
    for stage, materialization in enumerate(
        [View(), Table(), View(), Incremental()], start=1
    ):
        nodes = [
            Source(source.name, table=source.sql_name),
            Model(model.name, "SELECT * FROM {status_source}", materialization),
        ]
        build(Project(nodes), warehouse).raise_on_failure()
        if isinstance(materialization, Table):
            source.append(
                read_table(spark, data_dir, "order_updates").select("id", "status")
            )
        counts = model.read().groupBy("status").agg(F.count("*").alias("row_count"))
        relation_kind = F.lit(model.describe().kind).alias("kind")
        labelled = counts.select(
            F.lit(stage).alias("stage"), "status", relation_kind, "row_count"
        )
        stage_counts.append(warehouse[f"status_counts_{stage}"].store(labelled))
    return union_by_name(stage_counts)


def tokenized_changes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Split the changes into a payload and a receipt table that share a random UUID per row.

    The UUIDs are materialized once in a staging table, so both writes see the same values.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    payload = warehouse["change_payload"]
    receipt = warehouse["change_receipt"]
    changes = read_table(spark, data_dir, "order_updates")
    batch = changes.select(
        F.expr("uuid()").alias("token"), "change_id", "batch_no", "id", "status"
    )
    with payload.staged(batch) as staged:
        payload.store(staged.select("token", "change_id", "id", "status"))
        receipt.store(staged.select("token", "batch_no"))
    return payload.read().join(receipt.read(), "token").select(batch.columns)
