"""Tests for load atomicity: if a load fails at any write, readers still see the previous table."""

from datetime import date, datetime

import pytest

from tablewright import (
    Incremental,
    Snapshot,
    Warehouse,
    load_incremental,
    monthly,
    take_snapshot,
)
from tests.support import (
    as_multiset,
    fail_at_every_step,
    crash_at_every_step,
    schema_string,
)

JAN, FEB, MAR = (date(2024, month, 1) for month in (1, 2, 3))
MONTHLY = {"partition_by": monthly("day"), "repeatable": True}
SCHEMA_EVOLUTION = {"on_schema_change": "append_new_columns"}

LOAD_CONFIGS = {
    "append": Incremental(),
    "keyed with a new column": Incremental(key="id", **MONTHLY, **SCHEMA_EVOLUTION),
    "overwrite": Incremental(strategy="insert_overwrite", **MONTHLY),
    "append that rebuilds": Incremental(on_schema_change="sync_all_columns", **MONTHLY),
    "snapshot": Snapshot(
        "id", check="day", partition_by=monthly("scd_valid_to"), verify_key=False
    ),
}


@pytest.fixture(params=LOAD_CONFIGS)
def scenario(request, spark, frame):
    """Return callables that create the initial table and load a second batch into it."""
    config = LOAD_CONFIGS[request.param]
    id_type = "bigint" if "rebuilds" in request.param else "int"

    def load_batch(table, df, batch_id):
        progress = {"batch": str(batch_id), f"only in {batch_id}": "yes"}
        if isinstance(config, Snapshot):
            run_at = datetime(2025, batch_id, 1)
            take_snapshot(table, df.drop("note"), config, run_at, properties=progress)
        else:
            load_incremental(table, df, config, properties=progress)
        return table

    initial_df = frame("id int, day date", (1, JAN), (2, FEB))
    batch_df = frame(
        f"id {id_type}, day date, note string", (1, MAR, "a"), (3, JAN, "b")
    )
    return (
        lambda: load_batch(Warehouse.scratch(spark)["events"], initial_df, 1),
        lambda table: load_batch(table, batch_df.repartitionByRange(2, "id"), 2),
    )


def schema_and_rows(df):
    return schema_string(df), as_multiset(df)


def read_table_state(table):
    """Return the schema, rows and properties visible in the catalog, bypassing ``table.read()``."""
    return (
        schema_and_rows(table.spark.table(table.sql_name)),
        table.describe().properties,
    )


def test_failed_load_changes_nothing_and_retry_loads_exactly_once(scenario):
    setup, load = scenario
    before = read_table_state(setup())
    after = read_table_state(load(setup()))

    def verify(table, has_raised):
        if has_raised:
            assert read_table_state(table) == before
            load(table)
        assert read_table_state(table) == after
        return has_raised

    assert before != after and fail_at_every_step(setup, load, verify) == {False, True}


def test_crashed_load_never_exposes_partial_writes(scenario):
    setup, load = scenario
    committed_states = [
        schema_and_rows(setup().read()),
        schema_and_rows(load(setup()).read()),
    ]

    def verify(table):
        before_recovery = schema_and_rows(table.read())
        batch_id = int(table.recover().properties["batch"])
        assert (
            before_recovery
            == schema_and_rows(table.read())
            == committed_states[batch_id - 1]
        )
        assert table.warehouse.all_names() == ["events"]
        return batch_id

    assert crash_at_every_step(setup, load, verify) == {1, 2}
