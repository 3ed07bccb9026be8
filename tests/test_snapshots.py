"""Tests for SCD Type 2 snapshots, using stored tables and a Python reference implementation."""

import hashlib
import itertools
from datetime import UTC, date, datetime, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import (
    ConfigError,
    KeyViolation,
    Snapshot,
    Warehouse,
    monthly,
    take_snapshot,
)
from tablewright.errors import StaleChanges
from tablewright.functions.dates import timestamp_literal
from tablewright.operators.snapshots import (
    ChangeRule,
    apply_changes,
    as_of,
    compute_change_set,
    compute_next_history,
    build_new_versions,
    versions_from_observations,
)
from tests.support import as_multiset, crash_at_every_step

SOURCE_SCHEMA = "id int, email string, changed timestamp_ntz"
JAN, FEB, MAR, APR = (datetime(2024, month, 1) for month in range(1, 5))

states = st.tuples(
    st.sampled_from([None, "", "a"]), st.sampled_from([None, JAN, FEB, MAR])
)
extracts = st.lists(
    st.dictionaries(st.integers(0, 5), states, min_size=3), min_size=3, max_size=3
)


def collect_scd_versions(table, *columns):
    return as_multiset(table.read().select(*columns, "scd_valid_from", "scd_valid_to"))


def build_expected_history(runs, config):
    closed, current = [], {}
    for run_at, extract in runs:
        for key in current.keys() - extract.keys() if config.hard_deletes else ():
            closed.append((key, *current.pop(key), run_at))
        for key, (email, updated_at) in extract.items():
            valid_from = updated_at if config.updated_at else run_at
            if key in current:
                old_email, old_valid_from = current[key]
                is_newer = (
                    None not in (valid_from, old_valid_from)
                    and valid_from > old_valid_from
                )
                if not is_newer or (config.check and email == old_email):
                    continue
                closed.append((key, old_email, old_valid_from, valid_from))
            current[key] = (email, valid_from)
    return closed + [(key, *state, None) for key, state in current.items()]


@pytest.mark.parametrize(
    "config",
    [
        Snapshot("id", updated_at="changed"),
        Snapshot(
            "id",
            updated_at="changed",
            hard_deletes=True,
            partition_by=monthly("scd_valid_from"),
        ),
        Snapshot(
            "id", check="email", hard_deletes=True, partition_by=monthly("scd_valid_to")
        ),
        Snapshot("id", updated_at="changed", check="email"),
        Snapshot(
            "id",
            check="email",
            changes_only=True,
            partition_by=monthly("scd_valid_from"),
        ),
    ],
    ids=[
        "time",
        "time with deletes",
        "check with deletes",
        "time and check",
        "changes only",
    ],
)
@settings(max_examples=3)
@given(extracts=extracts)
def test_stored_history_matches_reference_implementation(
    spark, frame, config, extracts
):
    table = Warehouse.scratch(spark)["history"]
    runs = list(zip((FEB, MAR, APR), extracts, strict=True))
    for run_at, extract in runs:
        source_df = frame(
            SOURCE_SCHEMA, *((key, *state) for key, state in extract.items())
        )
        take_snapshot(table, source_df, config, run_at)
    assert collect_scd_versions(table, "id", "email") == as_multiset(
        build_expected_history(runs, config)
    )


@settings(max_examples=4)
@given(extracts)
def test_apply_changes_matches_compute_next_history(frame, extracts):
    rule = ChangeRule("id", updated_at="changed", hard_deletes=True)
    first_df, second_df, _ = (
        frame(SOURCE_SCHEMA, *((k, *state) for k, state in e.items())) for e in extracts
    )
    history_df = build_new_versions(first_df, rule, timestamp_literal(MAR))
    run_at = timestamp_literal(APR)
    applied_df = apply_changes(
        history_df, compute_change_set(second_df, history_df, rule, run_at), "id"
    )
    assert as_multiset(applied_df) == as_multiset(
        compute_next_history(second_df, history_df, rule, run_at)
    )


def test_apply_changes_is_idempotent_and_rejects_stale_change_sets(warehouse, frame):
    table = warehouse["history"]
    rule = Snapshot("id", updated_at="changed", hard_deletes=True)

    def store_change_set(name, run_at, *rows):
        changes_df = compute_change_set(
            frame(SOURCE_SCHEMA, *rows), table.read(), rule, timestamp_literal(run_at)
        )
        return warehouse[name].store(changes_df)

    def apply(changes_df):
        return as_multiset(table.store(apply_changes(table.read(), changes_df, "id")))

    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "a", JAN), (2, "a", JAN)), rule, JAN)
    stale_update_df = store_change_set(
        "stale_update", MAR, (1, "x", MAR), (2, "a", JAN)
    )
    stale_insert_df = store_change_set(
        "stale_insert", MAR, (1, "a", JAN), (2, "a", JAN), (3, "x", JAN)
    )
    first_changes_df = store_change_set("first", FEB, (1, "b", FEB), (3, "a", FEB))
    assert apply(first_changes_df) == apply(first_changes_df)
    for changes_df in (stale_update_df, stale_insert_df):
        with pytest.raises(StaleChanges):
            apply(changes_df)

    second_changes_df = store_change_set("second", APR, (1, "c", MAR), (2, "a", JAN))
    assert (
        apply(second_changes_df) == apply(first_changes_df) == apply(second_changes_df)
    )
    assert collect_scd_versions(table, "id") == as_multiset(
        [
            (1, JAN, FEB),
            (1, FEB, MAR),
            (1, MAR, None),
            (2, JAN, FEB),
            (2, JAN, None),
            (3, FEB, APR),
        ]
    )


def test_rejects_out_of_order_run(warehouse, frame):
    table = warehouse["history"]
    config = Snapshot("id", check="email")
    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "a", None)), config, MAR)
    late_df = frame(SOURCE_SCHEMA, (1, "b", None))
    with pytest.raises(StaleChanges, match="2024-03-01"):
        take_snapshot(table, late_df, config, FEB)
    with pytest.raises(Exception, match="the run is earlier"):
        compute_next_history(
            late_df, table.read(), config, timestamp_literal(FEB)
        ).collect()
    assert collect_scd_versions(table, "email") == as_multiset([("a", MAR, None)])


@pytest.mark.parametrize("changes_only", [False, True])
def test_key_and_updated_at_accept_sql_expressions(warehouse, frame, changes_only):
    table = warehouse["history"]
    updated_at_expr = "coalesce(changed, TIMESTAMP_NTZ '2024-01-01')"
    config = Snapshot(
        "id || '-' || lower(email)",
        updated_at=updated_at_expr,
        changes_only=changes_only,
    )
    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "a", None), (1, "b", FEB)), config)
    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "A", MAR), (1, "B", None)), config)
    assert collect_scd_versions(table, "email") == as_multiset(
        [("a", JAN, MAR), ("A", MAR, None), ("b", FEB, None)]
    )
    latest_version = table.read().filter("email = 'A'").first()
    assert latest_version.scd_id == hashlib.md5(b"1-a|2024-03-01 00:00:00").hexdigest()


def test_scd_id_hashes_full_key_and_valid_from(warehouse, frame):
    table, long_key = warehouse["history"], "k" * 80
    rows = [(long_key, 1, datetime(2024, 3, 10, 2, 30, 0, 120000)), (long_key, 2, None)]
    source_df = frame("a string, b int, changed timestamp_ntz", *rows)
    take_snapshot(table, source_df, Snapshot(("a", "b"), updated_at="changed"))
    hash_inputs = [f"{long_key}|1|2024-03-10 02:30:00.12", f"{long_key}|2|"]
    expected = [(hashlib.md5(text.encode()).hexdigest(),) for text in hash_inputs]
    assert as_multiset(table.read().select("scd_id")) == as_multiset(expected)


def test_run_timestamp_defaults_to_current_utc_time(warehouse, frame):
    started_at = datetime.now(UTC).replace(tzinfo=None)
    take_snapshot(
        warehouse["history"],
        frame(SOURCE_SCHEMA, (1, "a", None)),
        Snapshot("id", check="all"),
    )
    valid_from = warehouse["history"].read().first().scd_valid_from
    assert timedelta(0) <= valid_from - started_at < timedelta(minutes=5)


def test_nested_values_are_compared_by_content(warehouse, frame):
    table = warehouse["history"]
    config = Snapshot("id", check="all")
    schema = "id int, tags array<map<string,int>>"
    take_snapshot(
        table, frame(schema, (1, [{"a": 1, "b": 2}]), (2, [{"a": 1}])), config, JAN
    )
    take_snapshot(
        table, frame(schema, (1, [{"b": 2, "a": 1}]), (2, [{"a": None}])), config, FEB
    )
    assert collect_scd_versions(table, "id") == as_multiset(
        [(1, JAN, None), (2, JAN, FEB), (2, FEB, None)]
    )


def test_schema_evolution_adds_and_widens_columns_without_dropping_any(
    warehouse, frame
):
    table = warehouse["history"]
    config = Snapshot("id", check="size")
    take_snapshot(
        table,
        frame("id int, size int, old string", (1, 1, "x"), (2, 2, "y")),
        config,
        JAN,
    )
    take_snapshot(
        table,
        frame("ID int, size bigint, new string", (1, 1, "p"), (2, 2**40, "q")),
        config,
        FEB,
    )
    assert collect_scd_versions(table, "id", "size", "old", "new") == as_multiset(
        [
            (1, 1, "x", None, JAN, None),
            (2, 2, "y", None, JAN, FEB),
            (2, 2**40, None, "q", FEB, None),
        ]
    )


def test_new_check_column_versions_each_row_once_after_crash_and_retry(spark, frame):
    config = Snapshot("id", check="all", verify_key=False)

    def create_table():
        table = Warehouse.scratch(spark)["history"]
        take_snapshot(table, frame("id int, a int", (1, 1), (2, 2)), config, JAN)
        return table

    def take_second_snapshot(table):
        take_snapshot(table, frame("id int, a int, b int", (1, 1, None)), config, FEB)

    def retry_and_verify(table):
        take_second_snapshot(table)
        assert collect_scd_versions(table, "id") == as_multiset(
            [(1, JAN, FEB), (1, FEB, None), (2, JAN, None)]
        )
        assert table.warehouse.all_names() == ["history"]

    crash_at_every_step(create_table, take_second_snapshot, retry_and_verify)


def test_partitioned_snapshot_closes_each_version_once_after_crash_and_retry(
    spark, frame
):
    layout = monthly("scd_valid_to")
    config = Snapshot("id", check="all", partition_by=layout, verify_key=False)

    def create_table():
        table = Warehouse.scratch(spark)["history"]
        take_snapshot(table, frame("id int, a int", (1, 1), (2, 2)), config, JAN)
        return table

    def take_second_snapshot(table):
        take_snapshot(table, frame("id int, a int", (1, 5), (2, 2)), config, FEB)

    def retry_and_verify(table):
        take_second_snapshot(table)
        assert collect_scd_versions(table, "a") == as_multiset(
            [(1, JAN, FEB), (5, FEB, None), (2, JAN, None)]
        )

    crash_at_every_step(create_table, take_second_snapshot, retry_and_verify)


def test_old_partitions_of_closed_versions_are_not_rewritten(warehouse, frame):
    table = warehouse["history"]
    config = Snapshot(
        "id", check="email", partition_by=monthly("scd_valid_to"), verify_key=False
    )
    for run_at in (JAN, FEB, MAR):
        take_snapshot(
            table, frame(SOURCE_SCHEMA, (1, str(run_at), None)), config, run_at
        )
    files_before = set(table.read().inputFiles())
    take_snapshot(table, frame(SOURCE_SCHEMA, (1, "last", None)), config, APR)
    assert len(files_before & set(table.read().inputFiles())) == 2
    assert collect_scd_versions(table) == as_multiset(
        [(JAN, FEB), (FEB, MAR), (MAR, APR), (APR, None)]
    )


@pytest.mark.parametrize("ids", [(1, 1), (1, None)])
def test_rejects_duplicate_or_null_keys(warehouse, frame, ids):
    with pytest.raises(KeyViolation):
        take_snapshot(
            warehouse["history"],
            frame("id int", *zip(ids)),
            Snapshot("id", check="all"),
        )
    assert warehouse.all_names() == []


def test_rejects_invalid_snapshot_config(warehouse, frame):
    for options in (
        {},
        {"check": []},
        {"check": "all", "changes_only": True, "hard_deletes": True},
    ):
        with pytest.raises(ConfigError):
            Snapshot("id", **options)
    source_df = warehouse["plain"].store(frame(SOURCE_SCHEMA))
    with pytest.raises(ConfigError, match="not a snapshot"):
        take_snapshot(warehouse["plain"], source_df, Snapshot("id", check="all"))
    with pytest.raises(ConfigError, match="unknown checked column"):
        take_snapshot(warehouse["history"], source_df, Snapshot("id", check="phone"))


def test_as_of_join_includes_valid_from_and_excludes_valid_to(frame):
    history_df = frame(
        "id int, email string, scd_valid_from timestamp_ntz, scd_valid_to timestamp_ntz",
        (1, "a", JAN, FEB),
        (1, "b", MAR, None),
    )
    days = [date(2023, 12, 31), JAN.date(), FEB.date(), APR.date(), None]
    facts_df = frame(
        "id int, day date", *((1, day) for day in days), (None, APR.date())
    )
    joined_df = as_of(
        facts_df, history_df, "id", F.col("day").cast("timestamp_ntz")
    ).select("day", "email")
    assert as_multiset(joined_df) == as_multiset(
        [*zip(days, [None, "a", None, "b", None]), (APR.date(), None)]
    )


@given(
    st.dictionaries(
        st.tuples(st.integers(0, 1), st.integers(0, 19)),
        st.sampled_from([None, "a", "b"]),
        min_size=12,
    )
)
@example(
    {(0, 0): "a", (0, 1): "b", (0, 2): "a", (0, 4): "a", (0, 8): "a", (0, 9): None}
)
def test_versions_from_observations_matches_reference_implementation(
    frame, observations
):
    rows = sorted(
        (key, JAN + timedelta(hours=6 * n), email)
        for (key, n), email in observations.items()
    )
    expected = []
    for key, key_rows in itertools.groupby(rows, key=lambda row: row[0]):
        change_rows = [
            next(group)
            for _, group in itertools.groupby(key_rows, key=lambda row: row[2])
        ]
        end_times = [row[1] for row in change_rows[1:]] + [None]
        expected += [
            (key, row[2], row[1], end)
            for row, end in zip(change_rows, end_times, strict=True)
        ]
    observations_df = frame("id int, seen timestamp_ntz, email string", *reversed(rows))
    assert as_multiset(
        versions_from_observations(observations_df, "id", "seen", "email")
    ) == as_multiset(expected)
