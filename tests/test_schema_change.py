"""Tests for schema change policies, type widening and altering column types."""

from datetime import date
from decimal import Decimal

import pytest

from tablewright import (
    Incremental,
    SchemaChangeError,
    alter_column_type,
    load_incremental,
    ranges,
)
from tablewright.functions.types import as_varchar, get_declared_type
from tests.support import (
    INJECTED_FAULT_MESSAGE,
    as_multiset,
    with_failing_column,
    schema_string,
)

OLD_SCHEMA = "id int, size int, note string"
OLD_ROWS = [(1, 10, "a"), (2, 20, "b"), (3, 30, "c")]
DRIFTED_SCHEMA = "parcel struct<grams:array<int>>, SIZE bigint, id int"
DRIFTED_ROW = ({"grams": [1, None]}, 2**40, 3)
PARCEL = ([1, None],)

LAYOUTS = {
    "append": {},
    "delete+insert": {"key": "id"},
    "patched": {"key": "id", "partition_by": ranges("id", 1)},
    "merge": {"key": "id", "strategy": "merge"},
    "insert_overwrite": {
        "strategy": "insert_overwrite",
        "partition_by": ranges("id", 1),
    },
}


@pytest.fixture
def table(warehouse, frame):
    warehouse["items"].store(frame(OLD_SCHEMA, *OLD_ROWS))
    return warehouse["items"]


def collect_sorted_rows(table):
    return [tuple(row) for row in table.read().orderBy("id", "size").collect()]


def get_gender_column_type(table):
    return get_declared_type(table.read().schema["GenDer"]).simpleString()


@pytest.mark.parametrize("layout", LAYOUTS)
def test_every_strategy_supports_append_new_columns(warehouse, frame, layout):
    table = warehouse["items"]
    config = Incremental(on_schema_change="append_new_columns", **LAYOUTS[layout])
    load_incremental(table, frame(OLD_SCHEMA, *OLD_ROWS), config)
    load_incremental(
        table,
        frame(DRIFTED_SCHEMA.replace("bigint", "int"), (DRIFTED_ROW[0], 40, 3)),
        config,
    )
    retained_rows = OLD_ROWS if layout == "append" else OLD_ROWS[:2]
    assert (
        schema_string(table.read()) == f"{OLD_SCHEMA}, parcel struct<grams:array<int>>"
    )
    expected_note = "c" if layout == "merge" else None
    assert collect_sorted_rows(table) == [
        *((*row, None) for row in retained_rows),
        (3, 40, expected_note, PARCEL),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_every_strategy_supports_sync_all_columns(warehouse, frame, layout):
    table = warehouse["items"]
    config = Incremental(on_schema_change="sync_all_columns", **LAYOUTS[layout])
    load_incremental(table, frame(OLD_SCHEMA, *OLD_ROWS), config)
    load_incremental(table, frame(DRIFTED_SCHEMA, DRIFTED_ROW), config)
    retained_rows = OLD_ROWS if layout == "append" else OLD_ROWS[:2]
    assert (
        schema_string(table.read())
        == "id int, size bigint, parcel struct<grams:array<int>>"
    )
    assert collect_sorted_rows(table) == [
        *((*row[:2], None) for row in retained_rows),
        (3, 2**40, PARCEL),
    ]


def test_appending_new_column_does_not_rewrite_files(table, frame):
    files_before = set(table.read().inputFiles())
    config = Incremental(on_schema_change="append_new_columns")
    load_incremental(
        table, frame("id int, `new one` date", (4, date(2024, 1, 1))), config
    )
    assert files_before < set(table.read().inputFiles())


def test_ignore_policy_drops_extra_columns_and_rejects_missing_columns(table, frame):
    load_incremental(
        table,
        frame("NOTE string, extra int, size string, id int", ("d", 0, "40", 4)),
        Incremental(),
    )
    with pytest.raises(SchemaChangeError, match="lacks note"):
        load_incremental(table, frame("id int, size int", (5, 50)), Incremental())
    assert schema_string(table.read()) == OLD_SCHEMA
    assert collect_sorted_rows(table) == [*OLD_ROWS, (4, 40, "d")]


def test_fail_policy_reports_all_differences_ignoring_case_and_order(table, frame):
    config = Incremental(on_schema_change="fail")
    with pytest.raises(
        SchemaChangeError, match="adds parcel, lacks note, retypes SIZE"
    ) as exc_info:
        load_incremental(table, frame(DRIFTED_SCHEMA, DRIFTED_ROW), config)
    assert exc_info.value.columns == ("parcel", "note", "SIZE")
    load_incremental(
        table, frame("NOTE string, Size int, ID int", ("d", 40, 4)), config
    )
    assert collect_sorted_rows(table) == [*OLD_ROWS, (4, 40, "d")]


def test_failed_load_preserves_previous_schema(warehouse, table, frame):
    batch_df = with_failing_column(
        warehouse["feed"].store(frame(DRIFTED_SCHEMA, DRIFTED_ROW)), "SIZE"
    )
    config = Incremental(key="id", on_schema_change="sync_all_columns", repeatable=True)
    with pytest.raises(Exception, match=INJECTED_FAULT_MESSAGE):
        load_incremental(table, batch_df, config)
    assert (
        schema_string(table.read()) == OLD_SCHEMA
        and collect_sorted_rows(table) == OLD_ROWS
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_varchar_length_widens_and_never_narrows(warehouse, frame, layout):
    table = warehouse["users"]
    config = Incremental(**LAYOUTS[layout])
    rows = [(1, "short"), (2, "é" * 28 + "  "), (3, "x")]
    for row, length, expected_length in zip(
        rows, (10, 30, 5), (10, 30, 30), strict=True
    ):
        batch_df = frame("id int, GenDer string", row).select(
            "id", as_varchar("GenDer", length)
        )
        load_incremental(table, batch_df, config)
        assert get_gender_column_type(table) == f"varchar({expected_length})"
    assert as_multiset(table.read()) == as_multiset(rows)


@pytest.mark.parametrize("overlong", ["abcdef", "abc   "])
def test_enforced_schema_raises_instead_of_truncating(warehouse, frame, overlong):
    table = warehouse["users"]
    config = Incremental(enforce_schema=True)

    def load_value(value, length):
        batch_df = frame("GenDer string", (value,)).select(as_varchar("GenDer", length))
        load_incremental(table, batch_df, config)

    load_value("abc", 3)
    load_value("ab", 9)
    with pytest.raises(Exception, match=r"does not fit varchar\(3\)"):
        load_value(overlong, 9)
    assert get_gender_column_type(table) == "varchar(3)"
    assert as_multiset(table.read()) == as_multiset([("abc",), ("ab",)])


def test_numeric_types_widen_within_type_family(warehouse, frame):
    table = warehouse["prices"]
    first_row = (1, Decimal("123.4"), 0.5)
    second_row = (2**40, Decimal("0.123"), 0.1)
    load_incremental(
        table, frame("a int, b decimal(4,1), c float", first_row), Incremental()
    )
    load_incremental(
        table, frame("a bigint, b decimal(4,3), c double", second_row), Incremental()
    )
    assert schema_string(table.read()) == "a bigint, b decimal(6,3), c double"
    assert as_multiset(table.read()) == as_multiset([first_row, second_row])


def test_nested_schema_evolution_matches_fields_by_name(warehouse, frame):
    table = warehouse["parcels"]
    old_df = frame(
        "id int, box array<struct<w:int,h:int>>", (1, [{"w": 1, "h": 2}, None])
    )
    new_df = frame(
        "id int, box array<struct<H:bigint,tags:map<string,int>,w:int>>",
        (2, [{"H": 2**40, "tags": {"a": 1}, "w": 3}]),
    )
    widened_df = frame(
        "id int, box array<struct<tags:map<string,bigint>>>", (3, [{"tags": {}}])
    )
    for batch_df in (old_df, new_df, widened_df):
        load_incremental(table, batch_df, Incremental(key="id"))
    assert (
        table.read().dtypes[1][1]
        == "array<struct<w:int,h:bigint,tags:map<string,bigint>>>"
    )
    assert dict(table.read().collect()) == {
        1: [(1, 2, None), None],
        2: [(3, 2**40, {"a": 1})],
        3: [(None, None, {})],
    }


def test_alter_column_type_allows_lossless_string_casts(warehouse, frame):
    table = warehouse["prices"]
    table.store(frame("price string, day string", ("0.10", "2024-03-10"), (None, None)))
    alter_column_type(table, "price", "decimal(3,1)")
    alter_column_type(table, "day", "date")
    assert as_multiset(table.read()) == as_multiset(
        [(Decimal("0.1"), date(2024, 3, 10)), (None, None)]
    )


def test_alter_column_type_preserves_column_order_and_values(table):
    alter_column_type(table, "SIZE", "numeric")
    assert schema_string(table.read()) == "id int, size decimal(28,6), note string"
    assert collect_sorted_rows(table) == OLD_ROWS


@pytest.mark.parametrize(
    ("stored_type", "value", "new_type"),
    [
        ("string", "ten", "int"),
        ("bigint", 2**40, "int"),
        ("double", 1.5, "bigint"),
        ("int", 1234, "varchar(3)"),
        ("int", 5, "boolean"),
        ("string", "1.239", "decimal(3,2)"),
        ("string", "2024-01-01 10:00:00", "date"),
        ("array<bigint>", [1, 2**40], "array<int>"),
    ],
)
def test_alter_column_type_rejects_lossy_casts(
    warehouse, frame, stored_type, value, new_type
):
    table = warehouse["values"]
    table.store(frame(f"v {stored_type}", (value,), (None,)))
    with pytest.raises(Exception, match="does not fit"):
        alter_column_type(table, "v", new_type)
    assert schema_string(table.read()) == f"v {stored_type}"
    assert [row.v for row in table.read().orderBy("v").collect()] == [None, value]
