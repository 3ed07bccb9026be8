"""Tests for incremental strategies, using Python reference implementations and stored tables."""

from datetime import date, datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import (
    ConfigError,
    Incremental,
    KeyViolation,
    load_incremental,
    monthly,
)
from tablewright.materializations.incremental import STRATEGIES
from tablewright.operators.incremental import delete_insert, drop_stale, merge
from tablewright.operators.joins import semi_join_batch
from tablewright.operators.rows import latest_per_key
from tablewright.sizes import LARGE_TABLE_SETTING
from tablewright.sources.batches import pending_batches
from tests.support import (
    INJECTED_FAULT_MESSAGE,
    as_multiset,
    with_failing_column,
    settings,
)

KEYED_SCHEMA = "shop string, number int, size int, note string"
KEY = ("shop", "number")
keyed_rows = st.lists(
    st.tuples(
        st.sampled_from([None, "", "S1", "S11"]),
        st.sampled_from([None, 0, 1, 11]),
        st.sampled_from([None, 1, 5]),
        st.sampled_from([None, "a", "b"]),
    ),
    max_size=14,
)

DATED_SCHEMA = "id int, day date, note string"
MONTHLY_ROWS = [(month, date(2024, month, 1), "old") for month in range(1, 13)]


def is_large(row):
    return row[2] is not None and row[2] > 2


def nulls_first(values):
    return [(value is not None, value) for value in values]


@given(keyed_rows, keyed_rows, st.booleans())
def test_delete_insert_matches_reference(frame, target, batch, use_predicate):
    keys = {row[:2] for row in batch}
    retained_rows = [
        row
        for row in target
        if row[:2] not in keys or (use_predicate and not is_large(row))
    ]
    predicates = ["size > 2"] if use_predicate else []
    result_df = delete_insert(
        frame(KEYED_SCHEMA, *target), frame(KEYED_SCHEMA, *batch), KEY, predicates
    )
    assert as_multiset(result_df) == as_multiset(retained_rows + batch)


@given(keyed_rows, keyed_rows, st.booleans(), st.booleans())
def test_merge_matches_reference(frame, target, batch, use_predicate, protect_note):
    incoming = {row[:2]: row for row in batch}
    expected, matched_keys = [], set()
    for row in target:
        if row[:2] in incoming and (is_large(row) or not use_predicate):
            matched_keys.add(row[:2])
            row = (
                *incoming[row[:2]][:3],
                (row if protect_note else incoming[row[:2]])[3],
            )
        expected.append(row)
    expected += [row for key, row in incoming.items() if key not in matched_keys]
    result_df = merge(
        frame(KEYED_SCHEMA, *target),
        frame(KEYED_SCHEMA, *incoming.values()),
        KEY,
        predicates=["size > 2"] if use_predicate else [],
        protected=["NOTE"] if protect_note else [],
    )
    assert as_multiset(result_df) == as_multiset(expected)


@given(keyed_rows, keyed_rows)
def test_latest_per_key_and_drop_stale_match_reference(frame, target, batch):
    latest = {
        row[:2]: row for row in sorted(batch, key=lambda row: nulls_first(row[2:]))
    }
    fresh_rows = [
        row
        for row in latest.values()
        if not any(
            nulls_first(old) > nulls_first(row) for old in target if old[:2] == row[:2]
        )
    ]
    deduplicated_df = latest_per_key(frame(KEYED_SCHEMA, *batch), KEY, ("size", "note"))
    assert as_multiset(deduplicated_df) == as_multiset(list(latest.values()))
    assert as_multiset(
        drop_stale(deduplicated_df, frame(KEYED_SCHEMA, *target), KEY, ("size", "note"))
    ) == as_multiset(fresh_rows)


@given(keyed_rows, keyed_rows)
def test_key_range_pruning_preserves_all_matches(spark, frame, target, batch):
    keys = {row[:2] for row in batch}
    with settings(spark, {LARGE_TABLE_SETTING: "0"}):
        matched_df = semi_join_batch(
            frame(KEYED_SCHEMA, *target), frame(KEYED_SCHEMA, *batch), KEY
        )
    assert as_multiset(matched_df) == as_multiset(
        [row for row in target if row[:2] in keys]
    )


def test_upsert_replaces_row_when_time_zone_changes_its_month(spark, warehouse):
    table = warehouse["events"]
    config = Incremental(key="id", partition_by=monthly("at"))
    for time_zone in ("UTC", "America/Los_Angeles"):
        with settings(spark, {"spark.sql.session.timeZone": time_zone}):
            batch_df = spark.range(1).selectExpr(
                "id", "TIMESTAMP '2024-02-01 01:00:00Z' AS at"
            )
            load_incremental(table, batch_df, config)
    assert table.read().count() == 1


def test_insert_only_batch_preserves_existing_partition_files(warehouse, frame):
    table = warehouse["orders"]
    config = Incremental(key="id", partition_by=monthly("day"))
    load_incremental(table, frame(DATED_SCHEMA, *MONTHLY_ROWS), config)
    files_before = set(table.read().inputFiles())
    late_row = (13, date(2024, 1, 9), "late")
    load_incremental(table, frame(DATED_SCHEMA, late_row), config)
    assert as_multiset(table.read()) == as_multiset([*MONTHLY_ROWS, late_row])
    assert files_before < set(table.read().inputFiles())


@pytest.mark.parametrize("strategy", ["delete+insert", "merge"])
def test_upsert_rewrites_only_files_with_matching_keys(warehouse, frame, strategy):
    table = warehouse["orders"]
    config = Incremental(key="id", strategy=strategy, partition_by=monthly("day"))
    load_incremental(table, frame(DATED_SCHEMA, *MONTHLY_ROWS), config)
    files_before = set(table.read().inputFiles())
    batch = [(11, date(2024, 12, 5), "moved"), (13, None, "new")]
    for _ in range(2):
        load_incremental(table, frame(DATED_SCHEMA, *batch), config)
        assert as_multiset(table.read()) == as_multiset(
            [*MONTHLY_ROWS[:10], MONTHLY_ROWS[11], *batch]
        )
    assert len(files_before & set(table.read().inputFiles())) == 11
    assert warehouse.all_names() == ["orders"]


@pytest.mark.parametrize("ids", ["id", "xxhash64(id)"], ids=["dense", "hashed"])
def test_single_row_batch_rewrites_one_file(spark, warehouse, ids):
    table = warehouse["orders"]
    config = Incremental(key="id")
    orders_df = spark.range(20_000).selectExpr(
        f"{ids} AS id", "md5(string(id)) AS note"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        load_incremental(table, orders_df, config)
    files_before = set(table.read().inputFiles())
    load_incremental(table, orders_df.limit(1).withColumn("note", F.lit("new")), config)
    assert (
        len(files_before) == 8
        and len(files_before - set(table.read().inputFiles())) == 1
    )
    assert (table.read().count(), table.read().filter("note = 'new'").count()) == (
        20_000,
        1,
    )


@pytest.mark.parametrize("strategy", ["delete+insert", "merge"])
def test_key_supports_sql_expressions(warehouse, frame, strategy):
    table = warehouse["contacts"]
    schema = "shop int, email string, seen int"
    config = Incremental(
        key=("shop", "lower(trim(email))"), strategy=strategy, latest_by="seen"
    )
    initial_df = frame(schema, (1, "A ", 1), (2, "a", 1), (1, None, 1), (1, "", 1))
    load_incremental(table, initial_df, config)
    load_incremental(
        table, frame(schema, (1, "A", 2), (1, " a", 3), (1, None, 2)), config
    )
    assert as_multiset(table.read()) == as_multiset(
        [(1, " a", 3), (2, "a", 1), (1, None, 2), (1, "", 1)]
    )
    for key in ("phone", "lower(phone)", "lower(email"):
        with pytest.raises(ConfigError, match="unknown key column"):
            load_incremental(table, frame(schema), Incremental(key=key))


def test_merge_keeps_row_in_partition_when_partition_column_is_protected(
    warehouse, frame
):
    table = warehouse["orders"]
    config = Incremental(
        key="id", strategy="merge", update_columns="note", partition_by=monthly("day")
    )
    load_incremental(table, frame(DATED_SCHEMA, *MONTHLY_ROWS), config)
    load_incremental(table, frame(DATED_SCHEMA, (1, date(2024, 12, 5), None)), config)
    assert as_multiset(table.read()) == as_multiset(
        [(1, date(2024, 1, 1), None), *MONTHLY_ROWS[1:]]
    )


def test_empty_batch_updates_properties_without_writing_files(warehouse, frame):
    table = warehouse["orders"]
    config = Incremental(key="id", partition_by=monthly("day"))
    load_incremental(table, frame(DATED_SCHEMA, *MONTHLY_ROWS), config)
    files_before = set(table.read().inputFiles())
    load_incremental(table, frame(DATED_SCHEMA), config, properties={"batch": "2"})
    assert set(table.read().inputFiles()) == files_before
    assert table.describe().properties == {"batch": "2"}


@pytest.mark.parametrize(
    "config",
    [
        Incremental(),
        Incremental(key="id"),
        Incremental(key="id", repeatable=True, partition_by=monthly("day")),
        Incremental(key="id", strategy="merge", repeatable=True),
        Incremental(strategy="insert_overwrite", partition_by=monthly("day")),
    ],
    ids=["append", "staged", "patched", "merge", "overwrite"],
)
def test_failed_load_leaves_existing_table_unchanged(warehouse, frame, config):
    table = warehouse["orders"]
    load_incremental(table, frame(DATED_SCHEMA, *MONTHLY_ROWS), config)
    batch_df = with_failing_column(
        warehouse["feed"].store(frame(DATED_SCHEMA, *MONTHLY_ROWS[:2])), "note"
    )
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        load_incremental(table, batch_df, config, properties={"batch": "2"})
    assert as_multiset(table.read()) == as_multiset(MONTHLY_ROWS)
    assert table.describe().properties == {}
    assert warehouse.all_names() == ["feed", "orders"]


def test_nondeterministic_batch_is_loaded_consistently(spark, warehouse):
    table = warehouse["numbers"]
    config = Incremental(key="id")
    load_incremental(table, spark.range(400).withColumn("fresh", F.lit(False)), config)
    sample_df = spark.range(400).filter(
        "double(reflect('java.lang.Math', 'random')) < 0.5"
    )
    load_incremental(table, sample_df.withColumn("fresh", F.lit(True)), config)
    assert sorted(row.id for row in table.read().collect()) == list(range(400))


def test_merge_rejects_duplicate_keys(warehouse, frame):
    table = warehouse["orders"]
    config = Incremental(key="id", strategy="merge")
    load_incremental(table, frame(DATED_SCHEMA, *MONTHLY_ROWS), config)
    with pytest.raises(KeyViolation, match="2 row"):
        load_incremental(
            table, frame(DATED_SCHEMA, (None, None, "a"), (None, None, "b")), config
        )
    assert as_multiset(table.read()) == as_multiset(MONTHLY_ROWS)


@pytest.mark.parametrize("strategy", ["delete+insert", "merge"])
def test_upsert_supports_key_only_table_with_quoted_identifiers(
    warehouse, frame, strategy
):
    table = warehouse["pairs"]
    schema = "`Order` int, `a.b c``d` string"
    config = Incremental(key=("order", "A.B c`d"), strategy=strategy)
    load_incremental(table, frame(schema, (1, "x"), (2, "y")), config)
    load_incremental(table, frame(schema, (2, "y"), (2, "z")), config)
    assert table.read().columns == ["Order", "a.b c`d"]
    assert as_multiset(table.read()) == as_multiset([(1, "x"), (2, "y"), (2, "z")])


def test_high_water_mark_is_exclusive_and_supports_lookback(warehouse, frame):
    schema = "at timestamp_ntz"
    noon = datetime(2024, 3, 10, 12)
    rows = [(noon + timedelta(hours=hours),) for hours in (-24, -23, 0, 1)] + [(None,)]
    for name, lookback, expected_new_rows in [
        ("plain", None, rows[3:4]),
        ("late", timedelta(1), rows[1:4]),
    ]:
        config = Incremental(high_water_mark="at", lookback=lookback)
        load_incremental(warehouse[name], frame(schema, (noon,)), config)
        load_incremental(warehouse[name], frame(schema, *rows), config)
        assert as_multiset(warehouse[name].read()) == as_multiset(
            [(noon,), *expected_new_rows]
        )


@pytest.mark.parametrize(
    ("stored", "fill", "total"), [([], True, 2), ([], False, 0), ([(None,)], True, 1)]
)
def test_fill_when_empty_with_null_high_water_mark(
    warehouse, frame, stored, fill, total
):
    table = warehouse["ids"]
    config = Incremental(high_water_mark="id", fill_when_empty=fill)
    load_incremental(table, frame("id int", *stored), config)
    load_incremental(table, frame("id int", (1,), (None,)), config)
    assert table.read().count() == total


def test_existing_view_or_full_refresh_triggers_rebuild(warehouse, frame):
    table = warehouse["ids"]
    config = Incremental(high_water_mark="id")
    table.store_view("SELECT 9 AS id")
    load_incremental(table, frame("id int", (5,)), config)
    assert as_multiset(table.read()) == as_multiset([(5,)])
    load_incremental(
        table, frame("id int, flag boolean", (1, True)), config, full_refresh=True
    )
    assert as_multiset(table.read()) == as_multiset([(1, True)])


def test_pending_batches_are_ordered_and_exclude_processed_batches(warehouse, frame):
    table = warehouse["log"]
    feed_df = frame("batch int", (10,), (-1,), (2,), (2,))
    batches = list(pending_batches(feed_df, "batch", table))
    assert [(batch.label, batch.size) for batch in batches] == [
        ("-1", 1),
        ("2", 2),
        ("10", 1),
    ]
    table.store(feed_df.filter("batch <= 2"), properties=batches[1].progress)
    assert [batch.label for batch in pending_batches(feed_df, "batch", table)] == ["10"]
    with pytest.raises(KeyViolation, match="no batch"):
        next(pending_batches(frame("batch int", (None,)), "batch", table))


@pytest.mark.parametrize("batches", [1, 4, 12])
def test_each_batch_reads_only_its_own_staged_files(warehouse, frame, batches):
    rows = [(datetime(2024, 3, 10, 2, 30, 0, n // 2), n) for n in range(2 * batches)]
    feed_df = warehouse["feed"].store(frame("at timestamp_ntz, n int", *rows))
    collected_rows = []
    for batch in pending_batches(feed_df, "at", warehouse["log"]):
        assert ["log__tw_stage" in path for path in batch.rows.inputFiles()] == [True]
        collected_rows += sorted(map(tuple, batch.rows.collect()))
    assert collected_rows == rows
    assert warehouse.all_names() == ["feed"]


@pytest.mark.parametrize("strategy", STRATEGIES)
def test_unpartitioned_table_is_migrated_to_configured_partitioning(
    warehouse, frame, strategy
):
    table = warehouse["orders"]
    table.store(frame(DATED_SCHEMA, *MONTHLY_ROWS[:2]), properties={"team": "sales"})
    config = Incremental(key="id", strategy=strategy, partition_by=monthly("day"))
    load_incremental(
        table, frame(DATED_SCHEMA, MONTHLY_ROWS[2]), config, properties={"batch": "2"}
    )
    assert as_multiset(table.read()) == as_multiset(MONTHLY_ROWS[:3])
    assert table.describe().partitions == (monthly("day"),)
    assert table.describe().properties == {"team": "sales", "batch": "2"}


@pytest.mark.parametrize(
    "options",
    [
        {"strategy": "upsert"},
        {"on_schema_change": "guess"},
        {"strategy": "insert_overwrite"},
        {"key": "id", "exclude_columns": "note"},
        {
            "key": "id",
            "strategy": "merge",
            "exclude_columns": "a",
            "update_columns": "b",
        },
        {"latest_by": "day"},
        {"lookback": 3},
    ],
    ids=str,
)
def test_rejects_invalid_config(options):
    with pytest.raises(ConfigError):
        Incremental(**options)
