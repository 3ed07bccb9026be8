"""Tests for column functions, metrics and Python steps."""

import hashlib
from datetime import UTC, date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tablewright import ConfigError
from tablewright.functions.dates import dateadd, parse_date, timestamp_literal, utc_now
from tablewright.functions.hashing import register_digest
from tablewright.functions.text import longest_string, split_part, split_words
from tablewright.operators.metrics import Dimension, Measure, compute_metrics
from tablewright.operators.python_steps import map_series
from tests.support import as_multiset, final_plan


def evaluate_expression(spark, expression):
    return spark.range(1).select(expression).first()[0]


def test_dateadd_clamps_to_month_end_and_ignores_dst(spark):
    before_dst = timestamp_literal("2024-03-10 01:30:00")
    month_end = timestamp_literal("2024-01-31")
    assert evaluate_expression(spark, dateadd(before_dst)) == datetime(
        2024, 3, 10, 2, 30
    )
    assert evaluate_expression(spark, dateadd(month_end, 1, "month")) == datetime(
        2024, 2, 29
    )


def test_timestamps_are_utc_regardless_of_session_time_zone(spark):
    now = datetime.now(UTC).replace(tzinfo=None)
    assert abs(evaluate_expression(spark, utc_now()) - now) < timedelta(minutes=5)
    tz_aware = datetime(2024, 1, 1, 5, tzinfo=timezone(timedelta(hours=2)))
    assert evaluate_expression(spark, timestamp_literal(tz_aware)) == datetime(
        2024, 1, 1, 3
    )


def test_parse_date_requires_exact_format_match(frame):
    invalid = [
        "29.02.2023",
        "1.02.2024",
        "01x02x2024",
        "01.02.2024\n",
        "01.01.0000",
        "",
        None,
    ]
    parsed_df = frame("text string", *zip(["29.02.2024", *invalid])).select(
        "text", parse_date("text", "DD.MM.YYYY")
    )
    assert dict(parsed_df.collect()) == {
        "29.02.2024": date(2024, 2, 29),
        **dict.fromkeys(invalid),
    }
    with pytest.raises(ConfigError):
        parse_date("text", "mm/yyyy")


@pytest.mark.parametrize(("part", "piece"), [(1, "a"), (2, ""), (-1, "c"), (4, "")])
def test_split_part_treats_delimiter_as_literal(spark, part, piece):
    assert evaluate_expression(spark, split_part(F.lit("a..c"), ".", part)) == piece


@pytest.mark.parametrize(
    ("text", "word"),
    [("😀😀 abc\tdef", "abc"), ("a\xa0b c", "a\xa0b"), (" \r\n", None)],
)
def test_longest_string_counts_code_points_and_returns_first_on_tie(spark, text, word):
    assert evaluate_expression(spark, longest_string(split_words(F.lit(text)))) == word


def test_digest_matches_hashlib(spark, frame):
    register_digest(spark)
    algorithms = [
        "MD5",
        "sha1",
        "sha224",
        "sha256",
        "sha384",
        "sha512",
        "sha3_256",
        "blake2b",
    ]
    cases = [(name, text) for name in algorithms for text in ("", "é😀 ", None)]
    digests_df = frame("name string, text string", *cases).selectExpr(
        "*", "digest(name, text)"
    )
    assert as_multiset(digests_df) == as_multiset(
        [
            (n, t, t if t is None else hashlib.new(n.lower(), t.encode()).hexdigest())
            for n, t in cases
        ]
    )
    with pytest.raises(Exception, match="unsupported hash type"):
        spark.sql("SELECT digest('rot13', NULL)").collect()


def test_common_digests_avoid_python_udf(spark):
    register_digest(spark)
    assert "Python" not in final_plan(
        spark.range(3).selectExpr("digest('sha256', string(id))")
    )


def test_metrics_group_by_time_grain(frame):
    df = frame(
        "at timestamp_ntz, user int, amount int",
        (datetime(2024, 3, 31, 23, 59), 1, 5),
        (datetime(2024, 1, 1), 1, None),
        (None, None, 2),
    )
    measures = [
        Measure("rows", "count"),
        Measure("users", "count_distinct", "user"),
        Measure("mean", "average", "amount"),
    ]
    metrics_df = compute_metrics(
        df, measures, [Dimension("quarter", "at", grain="quarter")]
    )
    assert as_multiset(metrics_df) == as_multiset(
        [(date(2024, 1, 1), 2, 1, 5.0), (None, 1, 0, 2.0)]
    )
    with pytest.raises(ConfigError):
        Measure("odd", "mode")


def test_map_series_passes_values_in_sorted_order(frame):
    points_df = frame(
        "id bigint, n int, letter string",
        (2**62 + 1, 2, "b"),
        (2**62 + 1, 1, "a"),
        (None, 1, "z"),
    )
    words_df = map_series(
        points_df,
        "id",
        ("n", "letter"),
        lambda _, letters: ["".join(letters)],
        "word string",
    )
    assert as_multiset(words_df) == as_multiset([(2**62 + 1, "ab"), (None, "z")])
