"""Tests for CSV parsing, type inference and seed loading. The malformed records are synthetic."""

import random
from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewright import ConfigError, Warehouse, load_seed, read_csv
from tablewright.functions.types import get_declared_type
from tablewright.sources.csv import parse_lines, write_csv
from tablewright.sources.text_types import infer_types, text_type
from tests.odd_tables import TEXTS
from tests.support import as_multiset, schema_string
from tests.support import settings as session_settings


def reference_split_fields(text):
    """Split a record into fields with an RFC 4180 state machine; return ``None`` if misquoted."""
    fields, state = [""], "start"
    for character in text:
        if state == "quoted":
            state = "closed" if character == '"' else state
            fields[-1] += "" if character == '"' else character
        elif character == ",":
            fields, state = [*fields, ""], "start"
        elif character == '"' and state != "plain":
            fields[-1] += '"' if state == "closed" else ""
            state = "quoted"
        elif character in '"\r\n' or state == "closed":
            return None
        else:
            fields[-1], state = fields[-1] + character, "plain"
    return None if state == "quoted" else fields


@pytest.fixture
def csv_file(spark, tmp_path):
    def make_csv_source(text, **options):
        path = tmp_path / f"seed_{len(list(tmp_path.iterdir()))}.csv"
        path.write_bytes(text.encode())
        return read_csv(spark, str(path), **options)

    return make_csv_source


def test_parse_lines_matches_reference_parser(frame):
    texts = [""]
    for _ in range(6):
        texts = ["", *(text + character for text in texts for character in '",a\n')]
    texts += ["a\\,\r", '"\\",\\', '"\r\n",é\x85', '"' + 'x""' * 50_000 + '",']
    parsed = parse_lines(frame("line string", *zip(texts)), "line", 2).collect()
    assert {row.raw_text: row.fields for row in parsed} == {
        t: reference_split_fields(t) for t in texts
    }
    errors = {row.raw_text: row.problem for row in parsed}
    assert [errors[t] for t in ("", '"', "a", "a,")] == [
        "blank",
        "quoting",
        "field_count",
        None,
    ]


def test_infers_narrowest_type_that_fits_all_values(frame):
    cases = [
        ("boolean", ["true", "FALSE", None]),
        ("int", ["007", "-2147483648", "2018", "1"]),
        ("bigint", ["1", "2147483648"]),
        ("double", ["1", "0.5"]),
        ("double", ["9223372036854775808"]),
        ("date", ["2024-02-29"]),
        ("timestamp", ["2024-02-29", "2024-03-10 02:30:00"]),
        *(
            ("string", ["1", text])
            for text in ("true", "2024-02-29", " 1", "1\n", "+1", "1.", "-", "١")
        ),
        *(
            ("string", [text])
            for text in (None, "2023-02-29", "2024-01-01 24:00:00", "falſe")
        ),
    ]
    rows = [
        (case_id, value) for case_id, (_, texts) in enumerate(cases) for value in texts
    ]
    inferred_df = infer_types(
        frame("number int, value string", *rows), "number"
    ).orderBy("number")
    assert [row.inferred_type for row in inferred_df.collect()] == [
        dtype for dtype, _ in cases
    ]


@pytest.mark.parametrize(
    ("declared", "fitting", "unfit"),
    [
        ("bit", {"1": True, "0": False}, ["true", "2"]),
        ("integer", {"-007": -7}, ["2147483648", "1.0", " 1"]),
        ("numeric", {"-0.0000005": Decimal("-0.000001")}, ["9" * 23, "1e2"]),
        ("float", {"1.0E7": 1e7, "-Infinity": float("-inf")}, ["9" * 400, "1d"]),
        (
            "datetime",
            {"2024-03-10T02:30:00.5": datetime(2024, 3, 10, 2, 30, 0, 500000)},
            ["2024"],
        ),
    ],
)
def test_declared_type_parses_only_valid_literals(frame, declared, fitting, unfit):
    parser = text_type(declared)
    text_col = F.col("text")
    expected = {**fitting, **dict.fromkeys([*unfit, None])}
    df = frame("text string", *zip(expected))
    assert dict(df.select(text_col, parser.parse(text_col)).collect()) == expected


@settings(max_examples=6)
@given(st.lists(st.text('",\\\r\n\0 a#é😀', max_size=6), min_size=60, max_size=60))
def test_arbitrary_strings_round_trip_through_csv(
    spark, frame, tmp_path_factory, generated_texts
):
    texts = [*TEXTS, *generated_texts, None, "x" * 70_000]
    rows = list(zip(texts, reversed(texts), strict=True))
    path = str(tmp_path_factory.mktemp("export") / "texts")
    write_csv(frame("a string, b string", *rows), path)
    loaded_df = load_seed(
        Warehouse.scratch(spark)["texts"],
        read_csv(spark, path),
        {"a": "text", "b": "text"},
    )
    assert as_multiset(loaded_df) == as_multiset(
        [(a or None, b or None) for a, b in rows]
    )


def test_typed_values_round_trip_through_csv(spark, warehouse, frame, tmp_path):
    types = {
        "n": "bigint",
        "x": "double",
        "flag": "boolean",
        "day": "date",
        "at": "timestamp_ntz",
    }
    df = frame(
        ", ".join(f"{name} {dtype}" for name, dtype in types.items()),
        (
            -(2**63),
            1e-300,
            True,
            date(1582, 10, 10),
            datetime(2024, 3, 10, 2, 30, 0, 1),
        ),
        (None, None, None, None, None),
    )
    write_csv(df, str(tmp_path / "typed"))
    loaded_df = load_seed(
        warehouse["typed"], read_csv(spark, str(tmp_path / "typed")), types
    )
    assert schema_string(loaded_df) == schema_string(df) and as_multiset(
        loaded_df
    ) == as_multiset(df)


@pytest.mark.parametrize("multiline", [True, False])
def test_declared_types_override_inferred_types(warehouse, csv_file, multiline):
    text = "﻿Id;Zip Code;seen;spare\r\n1;007;2024-01-31;\r\n2;010;;\r\n"
    csv = csv_file(text, delimiter=";", multiline=multiline)
    loaded_df = load_seed(warehouse["places"], csv, {"zip code": "text"})
    assert (
        schema_string(loaded_df) == "Id int, Zip Code string, seen date, spare string"
    )
    assert as_multiset(loaded_df) == as_multiset(
        [(1, "007", date(2024, 1, 31), None), (2, "010", None, None)]
    )


def test_header_only_file_creates_empty_table(warehouse, csv_file):
    loaded_df = load_seed(warehouse["empty"], csv_file("a,b\n"))
    assert schema_string(loaded_df) == "a string, b string" and loaded_df.count() == 0


@pytest.mark.parametrize("types", [{"id": "int"}, {"id": "int", "name": "text"}])
@pytest.mark.parametrize("bad_line", ["x,b", "2", "2,b,c", '2,"b', '2,b"', ""])
def test_malformed_seed_leaves_existing_table_unchanged(
    warehouse, csv_file, types, bad_line
):
    table = warehouse["people"]
    load_seed(table, csv_file("id,name\n1,a\n"), types)
    with pytest.raises(Exception, match="bad CSV record for people"):
        load_seed(table, csv_file(f"id,name\n3,c\n{bad_line}\n"), types)
    assert as_multiset(table.read()) == as_multiset([(1, "a")])
    assert warehouse.all_names() == ["people"]


def test_bad_records_are_quarantined_in_rejects_table(warehouse, csv_file):
    csv = csv_file("id,name\n1,a\nx,b\n2,b,c\n")
    rejects = warehouse["rejects"]
    for _ in range(2):
        assert as_multiset(
            load_seed(warehouse["people"], csv, {"id": "int"}, rejects=rejects)
        ) == as_multiset([(1, "a")])
    assert as_multiset(rejects.read()) == as_multiset(
        [("x,b", "id is not int"), ("2,b,c", "field_count")]
    )


def reference_records(lines):
    """Group lines into the shortest validly quoted records, falling back to one malformed line."""
    records, start = [], 0
    while start < len(lines):
        ends = range(start + 1, min(start + 60, len(lines)) + 1)
        candidates = {
            end: "\n".join(lines[start:end]).removesuffix("\r") for end in ends
        }
        start = next(
            (
                end
                for end in ends
                if reference_split_fields(candidates[end]) is not None
            ),
            ends[0],
        )
        records.append(
            (candidates[start], str(reference_split_fields(candidates[start])))
        )
    return records


@pytest.mark.parametrize("block_bytes", ["128m", "900"])
def test_each_line_belongs_to_exactly_one_record(spark, csv_file, block_bytes):
    rng = random.Random(0)
    lines = ["".join(rng.choices('""",,a\r', k=rng.randrange(6))) for _ in range(3000)]
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": block_bytes}):
        records = csv_file("\n".join(["a,b", *lines, ""])).records.collect()
    assert as_multiset(
        [(row.raw_text, str(row.fields)) for row in records]
    ) == as_multiset(reference_records(lines))


@pytest.mark.parametrize("multiline", [True, False])
def test_malformed_quoting_does_not_affect_other_lines(warehouse, csv_file, multiline):
    text = 'id,name\n1,a\n2,"b\n3,c\n\n4,"a"x\n5,b"c\nid,name\n6,e'
    rejects = warehouse["rejects"]
    csv = csv_file(text, multiline=multiline)
    loaded_df = load_seed(warehouse["people"], csv, rejects=rejects)
    assert as_multiset(loaded_df) == as_multiset(
        [("1", "a"), ("3", "c"), ("id", "name"), ("6", "e")]
    )
    assert dict(rejects.read().collect()) == {
        "": "blank",
        **dict.fromkeys(['2,"b', '4,"a"x', '5,b"c'], "quoting"),
    }


def test_single_column_csv_preserves_nulls_and_blank_lines(
    spark, frame, csv_file, tmp_path
):
    assert as_multiset(csv_file("a\nx\n\n").records.select("problem")) == as_multiset(
        [(None,), ("blank",)]
    )
    write_csv(frame("a string", (None,)), str(tmp_path / "nulls"))
    assert read_csv(spark, str(tmp_path / "nulls")).records.collect() == [
        ('""', [""], None)
    ]


def test_files_must_have_matching_headers(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text('"a","b"\n3,4\n')
    assert read_csv(spark, str(tmp_path)).records.count() == 2
    (tmp_path / "three.csv").write_text("b,a\n")
    with pytest.raises(ConfigError, match="one header"):
        read_csv(spark, str(tmp_path))


def test_varchar_length_is_enforced_without_truncation(warehouse, csv_file):
    csv = csv_file("a,b\né😀x,1\nab  ,2\n,3\n")
    rejects = warehouse["rejects"]
    loaded_df = load_seed(warehouse["codes"], csv, {"a": "VARCHAR(3)"}, rejects=rejects)
    assert get_declared_type(loaded_df.schema["a"]).simpleString() == "varchar(3)"
    assert as_multiset(loaded_df) == as_multiset([("é😀x", 1), (None, 3)])
    assert as_multiset(rejects.read()) == as_multiset(
        [("ab  ,2", "a is not VARCHAR(3)")]
    )


def test_rejects_number_that_overflows_inferred_type(warehouse, csv_file):
    csv = csv_file(f"n\n1\n{'9' * 400}\n")
    rejects = warehouse["rejects"]
    assert as_multiset(
        load_seed(warehouse["numbers"], csv, rejects=rejects)
    ) == as_multiset([(1.0,)])
    assert as_multiset(rejects.read().select("problem")) == as_multiset(
        [("n is not double",)]
    )
    with pytest.raises(Exception, match="n is not double"):
        load_seed(warehouse["numbers"], csv)


def test_rejects_unknown_columns_and_unsupported_types(warehouse, csv_file):
    for types in ({"age": "int"}, {"id": "array<int>"}):
        with pytest.raises(ConfigError):
            load_seed(warehouse["people"], csv_file("id\n1\n"), types)
