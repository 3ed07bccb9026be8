"""Validation, type inference and loading of uploaded CSV files.

Uploads are stored unparsed in ``csv_lines``, one row per record, with headers in ``csv_headers``.
Records are parsed strictly and without trimming, so no value changes silently. Empty fields are
read as null, and a malformed record never affects other records.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.text import empty_as_null
from tablewright.materializations.seeds import load_seed
from tablewright.operators.joins import lookup
from tablewright.sizes import repartition_if_small
from tablewright.sources.csv import CsvTable, explode_fields, parse_lines, read_csv
from tablewright.sources.tables import read_table
from tablewright.sources.text_types import (
    PLAIN_DATE,
    PLAIN_DOUBLE,
    PLAIN_TIMESTAMP,
    infer_types,
)
from tablewright.warehouse import Relation, Warehouse

MEMBER_TYPES = {
    "id": "bigint",
    "full_name": "text",
    "subscribed": "boolean",
    "tenure": "int",
    "balance": PLAIN_DOUBLE,
    "joined_on": PLAIN_DATE,
    "created_at": PLAIN_TIMESTAMP,
    "postal_code": "text",
    "note": "text",
}

BOUNDED_MEMBER_TYPES = {
    **dict.fromkeys(MEMBER_TYPES, "text"),
    "full_name": "varchar(20)",
    "postal_code": "varchar(10)",
    "note": "varchar(300)",
}

ACCOUNT_HEADER = "Account_Id,branch code,Seats,rate,Opened,is_active,flag,fiscal_year,quota,last_seen,spare"
DECLARED_ACCOUNT_TYPES = {
    "Account_Id": "bigint",
    "branch code": "text",
    "Seats": "bigint",
    "rate": "numeric",
    "flag": "bit",
    "fiscal_year": "text",
}

USER_TYPES = {
    "id": "bigint",
    "first_name": "text",
    "last_name": "text",
    "email": "text",
    "gender": "text",
    "ip_address": "text",
    "updated_at": "timestamp",
}


def malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the malformed lines of the uploaded files, each with its failure reason."""
    found_fields = F.when(F.col("problem") == "field_count", F.size("fields"))
    # Unlike a filter, explode drops the valid lines without parsing each line a second time.
    reason = F.explode(F.array_compact(F.array("problem")))
    return _read_uploaded_records(spark, data_dir).select(
        "line_id",
        "file_name",
        reason.alias("reason"),
        found_fields.alias("found_fields"),
    )


def inferred_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of every uploaded file in a single pass over all values."""
    values = explode_fields(_read_uploaded_records(spark, data_dir), keep="file_name")
    header_columns = (
        _read_headers(spark, data_dir)
        .select("file_name", F.posexplode("header").alias("place", "column_name"))
        .select("file_name", (F.col("place") + 1).alias("column_index"), "column_name")
    )
    column_key = ["file_name", "column_index"]
    with_empty_columns = values.unionByName(header_columns, allowMissingColumns=True)
    return lookup(
        header_columns, infer_types(with_empty_columns, column_key), column_key
    )


def members_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the members file with its declared types; invalid records go to ``members_rejects``."""
    warehouse = warehouse or Warehouse.scratch(spark)
    upload = _read_uploaded_csv(spark, data_dir, "members", MEMBER_TYPES)
    members = warehouse["members"]
    rejects = warehouse["members_rejects"]
    return load_seed(members, upload, MEMBER_TYPES, rejects=rejects)


def bounded_member_outcomes(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the members file with ``VARCHAR`` length limits, and report each line's outcome.

    A line is ``loaded``, or rejected entirely as ``malformed`` or ``too_long`` in ``bad_column``.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    upload = _read_uploaded_csv(spark, data_dir, "members", BOUNDED_MEMBER_TYPES)
    rejects = warehouse["bounded_members_rejects"]
    members = load_seed(
        warehouse["bounded_members"], upload, BOUNDED_MEMBER_TYPES, rejects=rejects
    )
    bad_column = empty_as_null(F.regexp_extract("problem", "^(.+) is not varchar", 1))
    rejected = rejects.read().select(
        F.when(bad_column.isNull(), "malformed").otherwise("too_long").alias("outcome"),
        "line_id",
        bad_column.alias("bad_column"),
    )
    loaded = members.selectExpr(
        "'loaded' AS outcome", "id", "full_name", "postal_code", "note"
    )
    return rejected.unionByName(loaded, allowMissingColumns=True)


def accounts_table(
    spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None
) -> DataFrame:
    """Load the accounts file, inferring only the types that are not declared.

    Codes that look like numbers keep their leading zeros. Returns the declared columns.
    """
    warehouse = warehouse or Warehouse.scratch(spark)
    upload = _read_uploaded_csv(spark, data_dir, "accounts", ACCOUNT_HEADER.split(","))
    accounts = load_seed(
        warehouse["accounts"],
        upload,
        DECLARED_ACCOUNT_TYPES,
        rejects=warehouse["accounts_rejects"],
    )
    normalized_names = [
        name.lower().replace(" ", "_") for name in DECLARED_ACCOUNT_TYPES
    ]
    return accounts.select(*DECLARED_ACCOUNT_TYPES).toDF(*normalized_names)


def reload_users(users: Relation, csv_paths: Iterable[str]) -> DataFrame:
    """Overwrite the users table with each CSV file in turn. An invalid file leaves it unchanged."""
    for path in csv_paths:
        load_seed(users, read_csv(users.spark, path), USER_TYPES)
    return users.read()


def _read_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    headers = read_table(spark, data_dir, "csv_headers")
    return headers.select("file_name", F.split("header_text", ",").alias("header"))


def _read_uploaded_records(spark: SparkSession, data_dir: str) -> DataFrame:
    widths = _read_headers(spark, data_dir).select(
        "file_name", F.size("header").alias("width")
    )
    lines = read_table(spark, data_dir, "csv_lines")
    with_width = repartition_if_small(lookup(lines, widths, "file_name"), origin=lines)
    return parse_lines(with_width, "csv_text", F.col("width"))


def _read_uploaded_csv(
    spark: SparkSession, data_dir: str, file_name: str, header: Iterable[str]
) -> CsvTable:
    header = tuple(header)
    lines = read_table(spark, data_dir, "csv_lines").filter(
        F.col("file_name") == file_name
    )
    records = parse_lines(
        repartition_if_small(lines.drop("file_name")), "csv_text", len(header)
    )
    return CsvTable(header, records)
