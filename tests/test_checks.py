"""Tests for data quality checks, DataFrame diffs and column profiling."""

from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tablewright import (
    AcceptedValues,
    ConfigError,
    Fresh,
    Never,
    NoOverlap,
    NotNull,
    Relationships,
    Singular,
    Thresholds,
    Unique,
    run_checks,
    store_checks,
)
from tablewright.operators.diff import count_differences, diff_by_key
from tablewright.operators.profile import profile_columns
from tests.support import as_multiset, final_plan, settings

PAIRS_SCHEMA = "a int, b string"
pairs = st.lists(
    st.tuples(st.sampled_from([None, 0, 1]), st.sampled_from([None, "", "x"])),
    max_size=12,
)


@pytest.fixture
def read(frame):
    tables = {
        "pets": frame(
            "id int, kind string, owner int",
            (1, "cat", 1),
            (1, "Cat", 9),
            (2, "", 9),
            (None, None, None),
            (None, "cat", 1),
        ),
        "owners": frame("id int", (1,), (1,), (None,)),
    }
    return tables.get


def test_each_check_returns_its_failing_rows(read):
    assert as_multiset(Unique("pets", "id").offenders(read)) == as_multiset([(1, 2)])
    assert as_multiset(Unique("pets", ("id", "owner")).offenders(read)) == as_multiset(
        []
    )
    assert as_multiset(NotNull("pets", "kind").offenders(read)) == as_multiset(
        [(None, None, None)]
    )
    assert as_multiset(
        AcceptedValues("pets", "kind", ["cat", None]).offenders(read)
    ) == as_multiset([("Cat", 1), ("", 1)])
    orphans_df = Relationships("pets", "owner", to="owners", field="id").offenders(read)
    assert as_multiset(orphans_df) == as_multiset([(1, "Cat", 9), (2, "", 9)])


def test_thresholds_and_severity_determine_verdict(read):
    by_id = Thresholds("sum(id)")
    by_owner = Thresholds("sum(owner)")
    expected = {
        NotNull("pets", "id", name="strict"): (2, "error"),
        NotNull("pets", "id", name="mild", severity="warn"): (2, "warn"),
        NotNull("pets", "id", name="tolerant", thresholds=Thresholds(error_if="> 2")): (
            2,
            "warn",
        ),
        NotNull("pets", "id", name="capped", thresholds=Thresholds(limit=1)): (
            1,
            "error",
        ),
        NotNull("pets", "id", name="scoped", where="owner = 9"): (0, "pass"),
        NotNull("pets", "id", name="null measure", thresholds=by_id): (None, "pass"),
        Never("pets", "owner > 1", name="weighted", thresholds=by_owner): (18, "error"),
        Unique("pets", "owner", name="limited", thresholds=Thresholds(limit=0)): (
            0,
            "pass",
        ),
        Singular("owners", where="id > 1"): (0, "pass"),
    }
    report = run_checks(list(expected), read).collect()
    assert {row.test_name: (row.failures, row.verdict) for row in report} == {
        check.test_name: outcome for check, outcome in expected.items()
    }


def test_row_checks_on_same_model_share_one_scan(warehouse, read):
    pets_df = warehouse["pets"].store(read("pets"))
    checks = [
        NotNull("pets", "id"),
        NotNull("pets", "kind"),
        Never("pets", "owner > 5"),
    ]
    assert final_plan(run_checks(checks, lambda _: pets_df)).count("FileScan") == 1


def test_accepted_values_and_row_checks_share_one_scan(warehouse, read):
    pets_df = warehouse["pets"].store(read("pets"))
    checks = [
        NotNull("pets", "id"),
        AcceptedValues("pets", "kind", ["cat"]),
        AcceptedValues("pets", "owner", [1]),
    ]
    report_df = run_checks(checks, lambda _: pets_df).select("column_name", "failures")
    assert dict(report_df.collect()) == {"id": 2, "kind": 2, "owner": 1}
    assert final_plan(report_df).count("FileScan") == 1


def test_relationships_check_aggregates_child_rows_before_shuffle(spark, read):
    report_df = run_checks(
        [Relationships("pets", "owner", to="owners", field="id")], read
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "partial_count" in final_plan(report_df).partition("LeftAnti")[2]


@pytest.mark.parametrize("present", ["true", "id IS NULL", "false"])
def test_failure_counts_match_failing_rows(read, present):
    def read_filtered(name):
        return read(name).filter(present)

    at_most_one = Thresholds(limit=1)
    checks = [
        AcceptedValues("pets", "kind", ["cat", None]),
        AcceptedValues("pets", "kind", ["dog"], name="scoped kinds", where="id = 1"),
        AcceptedValues(
            "pets", "owner", [], name="limited owners", thresholds=at_most_one
        ),
        Relationships("pets", "owner", "owners", "id"),
        Relationships(
            "pets", "owner", "pets", "id", name="own parent", where="kind != ''"
        ),
        Relationships(
            "pets", "owner", "owners", "id", name="limited", thresholds=at_most_one
        ),
    ]
    report_df = run_checks(checks, read_filtered).select("test_name", "failures")
    assert dict(report_df.collect()) == {
        check.test_name: len(
            check.offenders(read_filtered).collect()[: check.thresholds.limit]
        )
        for check in checks
    }


def test_stored_failing_rows_match_failure_counts(warehouse, read):
    checks = [
        NotNull("pets", "id", keep_offenders=True),
        Unique("pets", "owner", keep_offenders=True, thresholds=Thresholds(limit=1)),
        NotNull("pets", "kind"),
    ]
    report_df = store_checks(warehouse, checks, read).select("column_name", "failures")
    assert dict(report_df.collect()) == {"id": 2, "owner": 1, "kind": 1}
    row_counts = {
        name: warehouse[name].read().count() for name in warehouse.all_names()
    }
    assert row_counts == {
        "check_results": 3,
        "offenders_pets_id_not_null": 2,
        "offenders_pets_owner_unique": 1,
    }
    with pytest.raises(ConfigError, match="a name of its own"):
        store_checks(warehouse, checks * 2, read)


@pytest.mark.parametrize(
    ("ages_in_hours", "is_fresh"),
    [([24], True), ([25], False), ([-1, 25], False), ([], False)],
)
def test_freshness_requires_recent_non_future_timestamp(frame, ages_in_hours, is_fresh):
    now = datetime(2024, 3, 10, 12)
    timestamps = [None, *(now - timedelta(hours=age) for age in ages_in_hours)]
    check = Fresh("feed", "at", timedelta(days=1), now)
    assert (
        check.offenders(lambda _: frame("at timestamp_ntz", *zip(timestamps))).isEmpty()
        == is_fresh
    )


def test_no_overlap_flags_only_overlapping_validity_intervals(frame):
    valid = [(1, 1, 2), (1, 2, None), (2, 1, 9), (2, 5, 5), (2, None, 4), (3, 1, None)]
    overlapping = [(2, 2, 3), (2, 8, None), (3, 1, None)]
    history_df = frame(
        "id int, scd_valid_from int, scd_valid_to int", *valid, *overlapping
    )
    assert as_multiset(
        NoOverlap("history", "id").offenders(lambda _: history_df)
    ) == as_multiset(overlapping)


def test_rejects_unknown_severity():
    with pytest.raises(ConfigError):
        NotNull("pets", "id", severity="fatal")


@given(pairs, pairs)
def test_count_differences_matches_multiset_subtraction(frame, left, right):
    only_left = (as_multiset(left) - as_multiset(right)).total()
    only_right = (as_multiset(right) - as_multiset(left)).total()
    counts_df = count_differences(
        frame(PAIRS_SCHEMA, *left), frame(PAIRS_SCHEMA, *right)
    )
    assert as_multiset(counts_df) == as_multiset(
        [(len(left) - len(right), only_left, only_right, only_left + only_right)]
    )


def test_count_differences_uses_one_shuffle(spark, warehouse, frame):
    left_df = warehouse["left"].store(
        frame(PAIRS_SCHEMA, (1, "x"), (1, "x"), (None, None), (2, ""))
    )
    right_df = warehouse["right"].store(
        frame(PAIRS_SCHEMA, (1, "x"), (None, None), (2, None))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        counts_df = count_differences(left_df, right_df.select("b", "a"))
        plan = final_plan(counts_df)
    assert as_multiset(counts_df) == as_multiset([(1, 2, 1, 3)])
    assert (plan.count("Exchange hashpartitioning"), plan.count("FileScan")) == (1, 2)
    assert as_multiset(
        count_differences(left_df.limit(0), right_df.limit(0))
    ) == as_multiset([(0, 0, 0, 0)])


def test_count_differences_handles_maps_nan_signed_zero_and_type_widening(frame):
    schema = "_sign double, `a.b` map<string, int>"
    nan = float("nan")
    left_df = frame(schema, (nan, [("x", 1), ("y", None)]), (0.0, None), (None, []))
    right_df = frame(schema, (nan, [("y", None), ("x", 1)]), (-0.0, None), (None, None))
    assert as_multiset(count_differences(left_df, right_df)) == as_multiset(
        [(0, 1, 1, 2)]
    )
    int_df = frame("a int", (1,), (1,))
    bigint_df = frame("a bigint", (1,), (2**32 + 1,))
    assert as_multiset(count_differences(int_df, bigint_df)) == as_multiset(
        [(0, 1, 1, 2)]
    )


def test_count_differences_requires_explicit_columns_when_column_sets_differ(frame):
    wide_df = frame("a int, b int", (1, 2))
    narrow_df = frame("A int", (1,))
    for left_df, right_df in ((wide_df, narrow_df), (narrow_df, wide_df)):
        with pytest.raises(ConfigError, match="only one side has b"):
            count_differences(left_df, right_df)
    assert count_differences(wide_df, narrow_df, "a").first().mismatched_rows == 0


def test_fractional_measure_is_reported_without_rounding(frame):
    check = NotNull("pets", "id", thresholds=Thresholds(measure="avg(share)"))
    report = run_checks(
        [check], lambda _: frame("id int, share double", (None, 0.4))
    ).first()
    assert (report.measure, report.failures, report.verdict) == (0.4, 1, "error")


def test_diff_by_key_reports_changed_columns(frame):
    schema = "id int, name string, tags map<string,int>"
    old_df = frame(
        schema,
        (1, "a", {"x": 1, "y": 2}),
        (2, None, {}),
        (3, "c", None),
        (None, "n", None),
    )
    new_df = frame(
        schema,
        (1, "a", {"y": 2, "x": 1}),
        (2, "", None),
        (4, None, None),
        (None, "N", None),
    )
    assert as_multiset(diff_by_key(old_df, new_df, "id")) == as_multiset(
        [
            (2, "changed", "name,tags"),
            (3, "removed", None),
            (4, "added", None),
            (None, "changed", "name"),
        ]
    )


def test_profile_counts_empty_strings_as_non_null(frame):
    schema = "`a b` string, tags map<string,int>"
    df = frame(schema, ("", {"x": 1}), ("", None), ("x", None), (None, {"x": 1}))
    assert as_multiset(profile_columns(df, estimate_distinct=True)) == as_multiset(
        [("a b", 1, "string", 4, 3, 1, 2), ("tags", 2, "map<string,int>", 4, 2, 2, 1)]
    )
    empty_profile_df = profile_columns(frame("a int"), estimate_distinct=True)
    assert as_multiset(empty_profile_df) == as_multiset([("a", 1, "int", 0, 0, 0, 0)])
