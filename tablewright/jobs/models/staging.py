"""Staging models that clean, cast and derive columns row by row."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.dates import (
    dateadd,
    parse_date,
    start_of_day,
    timestamp_literal,
)
from tablewright.functions.hashing import fingerprint, register_digest, surrogate_key
from tablewright.functions.text import empty_as_null, split_part
from tablewright.functions.types import cast_as, safe_cast
from tablewright.jobs.conventions import RETURN_STATUSES
from tablewright.jobs.projects.shop_models import STAGING_QUERIES
from tablewright.sources.tables import read_table

EMAIL_DIGESTS_SQL = """
SELECT id, algorithm, digest
FROM (
    SELECT
        id,
        digest('md5', email) AS md5,
        digest('sha1', email) AS sha1,
        digest('sha256', email) AS sha256,
        digest('sha3_256', email) AS sha3_256
    FROM {raw_users}
)
UNPIVOT INCLUDE NULLS (digest FOR algorithm IN (md5, sha1, sha256, sha3_256))
"""


def order_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute stable hashes of order columns and a surrogate key from store and receipt number."""
    return read_table(spark, data_dir, "raw_orders").select(
        "id",
        fingerprint("id").alias("id_hash"),
        fingerprint("order_date").alias("date_hash"),
        fingerprint("note").alias("note_hash"),
        surrogate_key("store_code", "receipt_no").alias("receipt_key"),
    )


def email_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize each account's email in SQL using four hash algorithms."""
    register_digest(spark)
    return spark.sql(
        EMAIL_DIGESTS_SQL, raw_users=read_table(spark, data_dir, "raw_users")
    )


def address_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract components of each account's email and IP address."""
    return read_table(spark, data_dir, "raw_users").select(
        "id",
        split_part("email", "@", 1).alias("mailbox"),
        split_part("email", "@", 2).alias("mail_domain"),
        split_part("email", ".", -1).alias("last_label"),
        split_part("ip_address", ".", 2).alias("second_octet"),
    )


def account_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive display names and flag internal, hosted and auto-generated accounts."""
    return read_table(spark, data_dir, "raw_users").select(
        "id",
        F.concat("first_name", F.lit(" "), "last_name").alias("full_name"),
        F.col("ip_address").startswith("10.").alias("is_internal"),
        F.col("email").like("%@mail___.example").alias("is_hosted"),
        F.col("last_name").contains("_").alias("has_underscore"),
    )


def order_deadlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive deadlines and the lookback window start from each order's ``updated_at``."""
    return read_table(spark, data_dir, "raw_orders").select(
        "id",
        "updated_at",
        dateadd("updated_at").alias("next_hour"),
        dateadd("updated_at", -7, "day").alias("week_before"),
        dateadd("updated_at", 1, "month").alias("next_month"),
        dateadd("updated_at", 1, "year").alias("next_year"),
    )


def accounts_stamped_now(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the run timestamp to each account and flag those with a future ``updated_at``."""
    now = timestamp_literal()
    return read_table(spark, data_dir, "raw_users").select(
        "id",
        "updated_at",
        (F.col("updated_at") > now).alias("is_future"),
        now.alias("checked_at"),
    )


def birth_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse free-text birth dates. Values that are not strictly month/day/year become null."""
    birth_date = parse_date("birth_text", "mm/dd/yyyy").alias("birth_date")
    return read_table(spark, data_dir, "people").select("id", "birth_text", birth_date)


def converted_sign_ups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast sign-up columns to the types downstream systems expect, using portable type names."""
    return read_table(spark, data_dir, "people").select(
        cast_as("id", "string").alias("id_string"),
        safe_cast("id", "int").alias("id_int"),
        cast_as("tenure", "bigint").alias("tenure_bigint"),
        cast_as("tenure", "float").alias("tenure_float"),
        cast_as("tenure", "numeric").alias("tenure_numeric"),
        cast_as("tenure", "boolean").alias("tenure_boolean"),
        cast_as("subscribed", "int").alias("subscribed_int"),
        cast_as(F.to_date("created_at"), "timestamp").alias("day_timestamp"),
        cast_as("created_at", "string").alias("created_string"),
    )


def cleaned_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map order statuses to groups, convert empty strings to null and fill in defaults."""
    status = F.col("status")
    status_group = (
        F.when(status.isin("placed", "shipped"), "open")
        .when(status == "completed", "done")
        .when(status.isin(*RETURN_STATUSES), "return")
        .otherwise("other")
    )
    return read_table(spark, data_dir, "raw_orders").select(
        "id",
        status_group.alias("status_group"),
        F.ifnull(empty_as_null("store_code"), F.lit("unknown")).alias("store"),
        empty_as_null("coupon_codes").alias("coupons"),
        F.zeroifnull("item_count").alias("item_total"),
        F.coalesce("updated_at", start_of_day("order_date")).alias("last_seen"),
    )


def payments_in_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert payment amounts from cents to currency units."""
    payments = read_table(spark, data_dir, "raw_payments")
    return spark.sql(STAGING_QUERIES["stg_payments"], raw_payments=payments)
