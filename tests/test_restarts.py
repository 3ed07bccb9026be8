"""Check that jobs produce the same results after task retries or a crash at any step."""

import functools
from datetime import date
from fractions import Fraction

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tablewright import Incremental, Summary, Warehouse, load_incremental, monthly
from tablewright.materializations.audited import QualityGate, load_audited
from tablewright.materializations.backfill import backfill
from tests.support import INJECTED_FAULT_MESSAGE, as_multiset, crash_at_every_step

DATED_SCHEMA = "id int, day date"
MON, TUE, WED = (date(2024, 1, day) for day in (1, 2, 3))


def daily_counts(warehouse, run_label=None):
    def count_by_day(orders_df, _):
        return orders_df.groupBy("day").agg(
            F.count("*").alias("orders"), F.lit(str(run_label)).alias("stamp")
        )

    return Summary(warehouse["daily"], warehouse["orders"], "day", count_by_day)


@pytest.mark.parametrize("key", [(), "id"], ids=["append", "keyed"])
def test_task_retry_after_write_does_not_duplicate_rows(spark, warehouse, key):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError(INJECTED_FAULT_MESSAGE)

    table = warehouse["numbers"]
    config = Incremental(key=key)
    load_incremental(table, spark.range(10), config)
    batch_df = spark.range(10, 40, 1, 3).mapInArrow(fail_on_first_attempt, "id bigint")
    load_incremental(table, batch_df, config)
    assert as_multiset(table.read()) == as_multiset(spark.range(40))


def test_summary_recomputes_only_changed_days(warehouse, frame):
    warehouse["orders"].store(
        frame(DATED_SCHEMA, (1, MON), (2, TUE), (3, WED), (4, None)), monthly("day")
    )
    daily_counts(warehouse, "old").rebuild()
    daily_counts(warehouse, "new").load(
        frame(DATED_SCHEMA, (1, TUE), (5, None)), Incremental(key="id")
    )
    assert as_multiset(warehouse["daily"].read()) == as_multiset(
        [(TUE, 2, "new"), (WED, 1, "old"), (None, 2, "new")]
    )


def test_restarted_summary_load_removes_stale_daily_aggregate(spark, frame):
    def set_up():
        summary = daily_counts(Warehouse.scratch(spark))
        summary.detail.store(frame(DATED_SCHEMA, (1, MON)))
        summary.rebuild()
        return summary

    def update_order_date(summary):
        summary.load(
            frame(DATED_SCHEMA, (1, TUE)), Incremental(key="id", repeatable=True)
        )

    def rerun_and_verify(summary):
        update_order_date(summary)
        assert as_multiset(summary.table.read().drop("stamp")) == as_multiset(
            [(TUE, 1)]
        )
        assert summary.table.warehouse.all_names() == ["daily", "orders"]

    crash_at_every_step(set_up, update_order_date, rerun_and_verify)


# The injected crash also fires during cleanup of the abandoned batch iterator.
@pytest.mark.filterwarnings("ignore::pytest.PytestUnraisableExceptionWarning")
def test_restarted_audited_load_writes_same_audit_log(spark, frame):
    source_df = frame("batch int, id int", (1, 1), (1, None))

    def set_up():
        warehouse = Warehouse.scratch(spark)
        warehouse["orders"].store(frame("id int", (1,), (1,), (1,), (2,)))
        return warehouse

    def run_load(warehouse):
        config = Incremental(key="id", repeatable=True)
        return load_audited(
            warehouse["orders"], warehouse["ledger"], source_df, "batch", config
        )

    def rerun_and_verify(warehouse):
        assert as_multiset(run_load(warehouse)) == as_multiset(
            [(1, 2, 0, "pass", 4, 3, 2, 3)]
        )
        assert as_multiset(warehouse["orders"].read()) == as_multiset(
            [(1,), (2,), (None,)]
        )
        assert warehouse.all_names() == ["ledger", "orders"]

    crash_at_every_step(set_up, run_load, rerun_and_verify)


@pytest.mark.parametrize("batches", [4, 12])
def test_failure_in_last_batch_does_not_block_earlier_batches(
    warehouse, frame, batches
):
    table = warehouse["orders"]
    audit_table = warehouse["ledger"]
    table.store(frame("id int"))
    source_df = frame(
        "batch int, id int",
        *[(batch_id, batch_id) for batch_id in range(1, batches + 1)]
    )
    failing_col = F.when(
        F.col("batch") == batches, F.raise_error(F.lit(INJECTED_FAULT_MESSAGE))
    ).otherwise(F.col("id"))
    run_load = functools.partial(
        load_audited, table, audit_table, source_df, "batch", Incremental()
    )
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        run_load(prepare=lambda df: df.withColumn("id", failing_col))
    assert table.read().count() == audit_table.read().count() == batches - 1
    assert run_load().count() == batches
    assert as_multiset(table.read()) == as_multiset(source_df.select("id"))


def test_quality_gate_tolerates_failure_rate_up_to_threshold(warehouse, frame):
    source_df = frame(
        "batch int, id int", (1, 1), (1, -1), (2, -2), (2, -3), (2, 2), (3, 3)
    )
    warehouse["orders"].store(frame("id int"))
    quality_gate = QualityGate("id < 0", Fraction(1, 2))
    audit_df = load_audited(
        warehouse["orders"],
        warehouse["ledger"],
        source_df,
        "batch",
        Incremental(),
        quality_gate,
    )
    assert as_multiset(
        audit_df.select("batch", "verdict", "rows_after")
    ) == as_multiset([(1, "warn", 2), (2, "error", 2), (3, "pass", 3)])


def test_restarted_backfill_resumes_from_committed_rows(spark, frame):
    source_df = frame(DATED_SCHEMA, (1, MON), (2, TUE), (3, TUE), (4, WED), (5, None))

    def run_backfill(warehouse):
        return backfill(
            warehouse["orders"], warehouse["runs"], source_df, "day", parts=2
        )

    def rerun_and_verify(warehouse):
        assert as_multiset(run_backfill(warehouse)) == as_multiset(
            [(1, MON, TUE, 3, 3), (2, WED, WED, 1, 4), (3, None, None, 1, 5)]
        )
        assert as_multiset(warehouse["orders"].read()) == as_multiset(source_df)

    crash_at_every_step(
        lambda: Warehouse.scratch(spark), run_backfill, rerun_and_verify
    )
