"""Sign-up and payment metrics."""

from pyspark.sql import DataFrame, SparkSession

from tablewright.operators.metrics import (
    Dimension,
    Measure,
    compute_metrics,
    estimate_quantiles,
    fill_calendar,
    running_total,
)
from tablewright.sources.tables import read_table

NUMBER_OF_PEOPLE = Measure("number_of_people", "count", "id")
YEARS_TENURE = Measure("years_tenure", "sum", "tenure")
SIGN_UP_DAY = Dimension("metric_day", "created_at", grain="day")

PERCENTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def sign_ups_by_color(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count people and sum their years of tenure by favorite color and sign-up day."""
    return compute_metrics(
        read_table(spark, data_dir, "people"),
        [NUMBER_OF_PEOPLE, YEARS_TENURE],
        [Dimension("favorite_color"), SIGN_UP_DAY],
    )


def sign_up_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sign-up counts and running totals by subscription status for every calendar day."""
    people = read_table(spark, data_dir, "people").filter("created_at IS NOT NULL")
    daily = compute_metrics(
        people, [NUMBER_OF_PEOPLE], [SIGN_UP_DAY, Dimension("subscribed")]
    )
    day = SIGN_UP_DAY.name
    count = NUMBER_OF_PEOPLE.name
    return fill_calendar(daily, day, "subscribed", count).select(
        day,
        "subscribed",
        count,
        running_total(count, day, "subscribed").alias("running_total"),
    )


def payment_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 amounts for each payment method."""
    payments = read_table(spark, data_dir, "raw_payments")
    estimates = estimate_quantiles(payments, "amount", PERCENTILES, "payment_method")
    return estimates.withColumnRenamed("value_count", "amount_count")
