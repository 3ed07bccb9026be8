"""Tests for source reads and crash recovery in the recurring shop refresh."""

from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from tablewright import Summary
from tablewright.jobs.projects.shop import refreshed_customer_mart
from tests.support import INJECTED_FAULT_MESSAGE, assert_matches_sql, settings

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def test_resumed_refresh_reads_payments_once_for_all_batches(spark, warehouse, odd_dir):
    original_insert = DataFrameWriter.insertInto
    payment_read_flags = []

    def insert_spy(writer, table):
        payment_read_flags.append(
            any("raw_payments" in path for path in writer._df.inputFiles())
        )
        original_insert(writer, table)

    with patch.object(
        Summary, "refresh", side_effect=OSError(INJECTED_FAULT_MESSAGE)
    ), pytest.raises(OSError):
        refreshed_customer_mart(spark, odd_dir, warehouse)
    with (
        settings(spark, {BROADCAST_THRESHOLD_KEY: "-1"}),
        patch.object(DataFrameWriter, "insertInto", insert_spy),
    ):
        refreshed_customer_mart(spark, odd_dir, warehouse)
        noop_refresh_df = refreshed_customer_mart(spark, odd_dir, warehouse)
    assert_matches_sql(refreshed_customer_mart, noop_refresh_df, odd_dir)
    assert warehouse.all_names() == ["customer_order_history", "paid_orders"]
    assert sum(payment_read_flags) == 1
