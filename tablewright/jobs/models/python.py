"""Models written as Python functions, whose parameter names declare their upstream dependencies."""

import functools
import itertools
import statistics
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import longest_string, split_words
from tablewright.jobs.conventions import RETURN_STATUSES
from tablewright.operators.joins import lookup
from tablewright.operators.python_steps import map_frames, map_groups, map_series
from tablewright.plans import Ephemeral, Model, Project, Source, build
from tablewright.sources.tables import table_path
from tablewright.warehouse import Warehouse

LATEST_INTERVAL_WEIGHT = 0.3
EARLIER_INTERVALS_WEIGHT = 0.7

SEASON_DAYS = 7
LAST_WEEK_WEIGHT = 0.3
EARLIER_WEEKS_WEIGHT = 0.7

RISK_FEATURES = ("item_total", "has_coupon", "is_online")
# A segment's observed return rate outweighs the fitted prior above this many settled orders.
PRIOR_WEIGHT_IN_ORDERS = 20


def note_statistics(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store the word count and longest word of every order note."""
    return _build_models(spark, data_dir, warehouse, Model("order_notes", order_notes))


def coupon_usage(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store coupon code counts per order, computed by a pandas model."""
    return _build_models(
        spark, data_dir, warehouse, Model("order_coupon_counts", order_coupon_counts)
    )


def ordering_rhythms(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store order frequency statistics for each customer."""
    return _build_models(
        spark, data_dir, warehouse, Model("customer_rhythms", customer_rhythms)
    )


def store_order_forecasts(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Store daily order counts for each store, with a forecast up to a week past its last order."""
    return _build_models(
        spark, data_dir, warehouse, Model("store_forecasts", store_forecasts)
    )


def return_risk_scores(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Train a return risk model on settled orders, and store a score for every order."""
    return _build_models(
        spark,
        data_dir,
        warehouse,
        Model("order_features", order_features, Ephemeral()),
        Model("order_segments", order_segments),
        Model("return_risk", return_risk),
    )


def order_notes(raw_orders: DataFrame, raw_users: DataFrame) -> DataFrame:
    note_stats = raw_orders.where("note IS NOT NULL").select(
        F.col("id").alias("order_id"),
        "user_id",
        F.size(split_words("note")).alias("word_count"),
        longest_string(split_words("note")).alias("longest_word"),
    )
    accounts = raw_users.selectExpr("id AS user_id", "true AS has_account")
    return (
        lookup(note_stats, accounts, "user_id")
        .drop("user_id")
        .fillna({"has_account": False})
    )


def order_coupon_counts(raw_orders: DataFrame) -> DataFrame:
    # Cast ids to string so values above 2**53 keep their precision in a pandas column with nulls.
    orders = raw_orders.selectExpr("string(id) AS id", "coupon_codes").dropna(
        subset="coupon_codes"
    )
    counts = map_frames(
        orders, count_codes, "order_id string, code_count int, distinct_codes int"
    )
    return counts.withColumn("order_id", F.col("order_id").cast("bigint"))


def count_codes(orders: pd.DataFrame) -> pd.DataFrame:
    codes = orders["coupon_codes"].str.split(",").explode()
    by_order = codes.where(codes != "").groupby(level=0)
    counts = {"code_count": by_order.count(), "distinct_codes": by_order.nunique()}
    return pd.DataFrame({"order_id": orders["id"], **counts})


def customer_rhythms(raw_orders: DataFrame) -> DataFrame:
    """Compute order frequency per customer, pre-aggregating by day to keep each series short."""
    daily = (
        raw_orders.where("user_id IS NOT NULL AND order_date IS NOT NULL")
        .groupBy("user_id", F.unix_date("order_date").alias("day"))
        .count()
    )
    schema = (
        "order_count bigint, active_days int, median_gap double, smoothed_gap double"
    )
    return map_series(daily, "user_id", ("day", "count"), rhythm, schema)


def rhythm(
    days: Sequence[int], orders: Sequence[int]
) -> tuple[int, int, float | None, float | None]:
    """Return a customer's order count, active day count, and median and smoothed gap in days."""
    gaps = [float(later - earlier) for earlier, later in itertools.pairwise(days)]
    if not gaps:
        return sum(orders), len(days), None, None
    smoothed_gap = functools.reduce(
        lambda acc, gap: LATEST_INTERVAL_WEIGHT * gap + EARLIER_INTERVALS_WEIGHT * acc,
        gaps,
    )
    return sum(orders), len(days), statistics.median(gaps), smoothed_gap


def store_forecasts(raw_orders: DataFrame) -> DataFrame:
    """Forecast daily order counts for each store.

    Orders are pre-aggregated by day, so group size scales with the date range, not order volume.
    """
    daily = (
        raw_orders.where("order_date IS NOT NULL")
        .groupBy("store_code", F.unix_date("order_date").alias("day"))
        .agg(F.count("*").alias("order_count"))
    )
    schema = "day int, order_count bigint, forecast double"
    return map_groups(daily, "store_code", weekly_forecast, schema).selectExpr(
        "store_code",
        "date_from_unix_date(day) AS metric_day",
        "order_count",
        "forecast",
    )


def weekly_forecast(store: pd.DataFrame) -> pd.DataFrame:
    """Zero-fill a store's missing days, and forecast each weekday with exponential smoothing."""
    first = store["day"].min()
    last = store["day"].max()
    counts = store.set_index("day")["order_count"].reindex(
        range(first, last + 1), fill_value=0
    )
    forecasts: list[float | None] = [None] * SEASON_DAYS
    for count in counts:
        previous_forecast = forecasts[-SEASON_DAYS]
        if previous_forecast is not None:
            count = LAST_WEEK_WEIGHT * count + EARLIER_WEEKS_WEIGHT * previous_forecast
        forecasts.append(count)
    days = pd.RangeIndex(first, last + SEASON_DAYS + 1, name="day")
    return counts.astype("Int64").reindex(days).reset_index().assign(forecast=forecasts)


def order_features(raw_orders: DataFrame) -> DataFrame:
    status = F.col("status")
    return raw_orders.select(
        "id",
        F.zeroifnull("item_count").alias("item_total"),
        F.isnotnull("coupon_codes").alias("has_coupon"),
        F.isnull("store_code").alias("is_online"),
        F.when(status.isin(*RETURN_STATUSES), 1)
        .when(status == "completed", 0)
        .alias("label"),
    )


def order_segments(order_features: DataFrame) -> DataFrame:
    """Count settled and returned orders per segment, so training does not rescan the orders."""
    return order_features.groupBy(*RISK_FEATURES).agg(
        F.count("label").alias("settled"),
        F.zeroifnull(F.sum("label")).alias("returned"),
    )


def return_risk(order_features: DataFrame, order_segments: DataFrame) -> DataFrame:
    """Score orders by segment return rate, shrinking small segments towards a logistic prior."""
    prior_returns = PRIOR_WEIGHT_IN_ORDERS * _fit_logistic_curve(order_segments)
    risk = (F.col("returned") + prior_returns) / (
        F.col("settled") + PRIOR_WEIGHT_IN_ORDERS
    )
    scores = order_segments.select(*RISK_FEATURES, risk.alias("risk"))
    return lookup(order_features, scores, RISK_FEATURES)


def _fit_logistic_curve(segments: DataFrame) -> Column:
    totals = [F.zeroifnull(F.sum(name)) for name in ("returned", "settled")]
    returned, settled = segments.agg(*totals).first()
    if returned in (0, settled):
        return F.lit((returned + 1) / (settled + 2))
    features = [F.col(name).cast("double") for name in RISK_FEATURES]
    training_data = segments.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("stack(2, 1, returned, 0, settled - returned) AS (label, orders)"),
    ).where("orders > 0")
    model = LogisticRegression(weightCol="orders").fit(training_data)
    terms = (
        float(w) * feature
        for w, feature in zip(model.coefficients, features, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_models(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None, *models: Model
) -> DataFrame:
    """Build the models from the raw orders and users, and return the last model's table."""
    sources = [
        Source(name, table_path(data_dir, name)) for name in ("raw_orders", "raw_users")
    ]
    result = build(Project([*sources, *models]), warehouse or Warehouse.scratch(spark))
    return result.raise_on_failure().read(models[-1].name)
