"""Query plan tests for skewed data: a third of rows share one key and nothing can be broadcast."""

import pytest
from pyspark.sql import functions as F

from tablewright.jobs.models import relational
from tablewright.jobs.projects import shop_models
from tablewright.operators.incremental import delete_insert, merge
from tablewright.operators.joins import lookup, matching, not_matching
from tablewright.operators.ordering import add_row_numbers, running_total
from tablewright.operators.rows import latest_per_key
from tablewright.operators.skew import SALT, salt_hot_keys
from tablewright.operators.snapshots import as_of
from tests.support import data_dir, final_plan, settings

NUM_ROWS = 90_000

# Cluster thresholds scaled down to the size of the test tables.
SMALL_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def totals(df):
    return df.groupBy("key").agg(F.count("*").alias("total"))


def as_orders(df):
    return df.selectExpr("key AS order_id", "key AS customer_id", "payload")


def as_payments(df):
    return df.selectExpr("key AS order_id", "payload AS payment_method", "id AS cents")


def as_history(df):
    return df.selectExpr("id AS key", "0 AS scd_valid_from", "id * 2 AS scd_valid_to")


JOINS = {
    "lookup": lambda df: lookup(df, totals(df), "key"),
    "matching": lambda df: matching(df, df, "key", nulls_match=True),
    "not_matching": lambda df: not_matching(df, df, "key"),
    "delete_insert": lambda df: delete_insert(df, df.filter("id > 500"), "key"),
    "merge": lambda df: merge(
        df, latest_per_key(df.filter("id > 500"), "key", "id"), "key"
    ),
    "as_of": lambda df: as_of(df, as_history(df), "key", F.col("id")),
    "order mart": lambda df: shop_models.orders(as_orders(df), as_payments(df)),
}


@pytest.fixture(params=["7", "NULL"], ids=["hot value", "hot null"])
def skewed(request, spark):
    with settings(spark, SMALL_CLUSTER_CONF):
        yield spark.range(0, NUM_ROWS, 1, 12).selectExpr(
            "id",
            f"if(id % 3 = 0, {request.param}, id) AS key",
            "md5(string(id)) AS payload",
        )


def max_task_row_fraction(df):
    return (
        df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]
        / NUM_ROWS
    )


@pytest.mark.parametrize("name", JOINS)
def test_aqe_splits_skewed_join_partition(skewed, name):
    assert "skew=true" in final_plan(JOINS[name](skewed))


@pytest.mark.parametrize("name", JOINS)
def test_salted_join_matches_unsalted_join(skewed, warehouse, name):
    def compute_checksum(df):
        return df.agg(F.count("*"), F.sum(F.hash(F.to_json(F.struct("*"))))).first()

    salted_df = JOINS[name](warehouse["events"].store(skewed))
    assert SALT in final_plan(salted_df)
    assert compute_checksum(salted_df) == compute_checksum(JOINS[name](skewed))


def test_salting_balances_join_without_aqe(spark, skewed, warehouse):
    single_file_df = warehouse["events"].store(skewed.coalesce(1))
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = lookup(single_file_df, totals(single_file_df), "key")
        assert (
            max_task_row_fraction(joined_df.filter("total IS NULL OR total > 0")) < 0.07
        )


def test_salting_is_skipped_when_unnecessary_or_key_types_differ(
    spark, skewed, warehouse
):
    events_df = warehouse["events"].store(skewed)
    string_key_df = events_df.selectExpr("string(key) AS key")
    assert salt_hot_keys(events_df, events_df, "id")[2] == ("id",)
    assert salt_hot_keys(events_df, string_key_df, "key")[2] == ("key",)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert salt_hot_keys(events_df, events_df, "key")[2] == ("key",)


def test_merge_scans_target_once_in_full_and_once_for_keys(spark, warehouse):
    df = spark.range(9000).selectExpr("id", "md5(string(id)) AS payload")
    target_df = warehouse["target"].store(df)
    batch_df = warehouse["batch"].store(df.limit(50))
    with settings(spark, SMALL_CLUSTER_CONF):
        plan = final_plan(merge(target_df, batch_df, "id"))
    scans = [
        line for line in plan.splitlines() if "FileScan" in line and ".target[" in line
    ]
    assert sorted("payload" in scan for scan in scans) == [False, True]
    assert plan.count("Exchange hashpartitioning") <= 5


def test_running_total_distributes_hot_key_across_tasks(skewed):
    totals_df = running_total(
        skewed.select("id", "key"), "id", "id", "total", within="key"
    )
    assert max_task_row_fraction(totals_df.filter("total >= 0")) < 0.15
    hot_key_df = totals_df.filter("id % 3 = 0 AND id > 7").withColumn(
        "steps", F.expr("id div 3")
    )
    assert hot_key_df.filter(
        "total - 3 * steps * (steps + 1) / 2 != coalesce(key, 0)"
    ).isEmpty()


def test_latest_per_key_uses_partial_aggregation_before_shuffle(skewed):
    plan = final_plan(latest_per_key(skewed, "key", "id"))
    assert "partial_max_by" in plan and "Window" not in plan


def test_row_numbering_distributes_duplicates_across_tasks(skewed):
    numbered_df = add_row_numbers(skewed.select("key"), "key")
    assert max_task_row_fraction(numbered_df) < 0.1
    keys = sorted(
        (row.key for row in skewed.collect()), key=lambda key: (key is not None, key)
    )
    assert sorted(map(tuple, numbered_df.collect())) == list(enumerate(keys, start=1))


def test_skewed_partition_is_written_by_multiple_tasks(skewed, warehouse):
    events_df = warehouse["events"].store(
        skewed.withColumn("part", F.expr("if(key = id, id % 20, -1)")), "part"
    )
    assert sum("part=-1" in path for path in events_df.inputFiles()) > 3


def test_scans_use_predicate_pushdown_and_column_pruning(spark):
    input_dir = data_dir("sf0.001")
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        filtered_plan = final_plan(relational.orders_to_follow_up(spark, input_dir))
        pruned_plan = final_plan(relational.change_feed(spark, input_dir))
    assert "PushedFilters: [IsNotNull(user_id)" in filtered_plan
    assert "shipping:struct<carrier:string>>" in pruned_plan
    assert "TakeOrderedAndProject" in final_plan(
        relational.largest_payments(spark, input_dir)
    )
