"""SCD Type 2 history: each state of a row is stored as a version with a validity interval.

A history table has the source columns plus four metadata columns. ``scd_valid_to`` is null for a
key's open (current) version, and is the only column ever updated on an existing version.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.errors import ConfigError, StaleChanges
from tablewright.functions.compare import to_comparable, is_distinct_from
from tablewright.functions.hashing import surrogate_key
from tablewright.functions.logic import all_of, any_of, holds
from tablewright.names import (
    Names,
    as_names,
    column,
    columns,
    require_columns,
    exclude_names,
)
from tablewright.operators.joins import (
    lookup,
    matching,
    not_matching,
    join_on_condition,
)
from tablewright.operators.keys import Key, resolve_column_or_expr
from tablewright.operators.schema_change import conform_to_schema, evolve_schema

VERSION_ID = "scd_id"
UPDATED_AT = "scd_updated_at"
VALID_FROM = "scd_valid_from"
VALID_TO = "scd_valid_to"
CHANGE_TYPE = "scd_change_type"
COMPARED_AT = "scd_compared_at"
HISTORY_COLUMNS = (VERSION_ID, UPDATED_AT, VALID_FROM, VALID_TO)

ALL_COLUMNS = "all"


@dataclass(frozen=True)
class ChangeRule:
    """Change detection settings that determine when a source row creates a new version.

    With ``updated_at``, a row has changed if that timestamp is after the open version's start, and
    the new version starts at that timestamp. With ``check`` (a list of columns or ``"all"``), a row
    has changed if any checked column differs, and the new version starts at the run time. If both
    are set, both conditions must be met. ``hard_deletes`` closes the versions of keys deleted from
    the source. ``key`` and ``updated_at`` may be SQL expressions.
    """

    key: Names
    updated_at: str | None = None
    check: Names | None = None
    hard_deletes: bool = False

    def __post_init__(self) -> None:
        if not as_names(self.key):
            raise ConfigError("a snapshot needs a key")
        if self.updated_at is None and self.check is None:
            raise ConfigError("a snapshot needs updated_at or check")
        if self.check is not None and not as_names(self.check):
            raise ConfigError("the list of checked columns is empty")

    def checked_columns(self, source: DataFrame) -> list[str]:
        if self.check == ALL_COLUMNS:
            return exclude_names(source.columns, self.key)
        return list(as_names(self.check or ()))

    def key_of(self, df: DataFrame) -> list[Column]:
        return [resolve_column_or_expr(df, part) for part in as_names(self.key)]

    def start_of(self, source: DataFrame, run_at: Column) -> Column:
        valid_from = (
            resolve_column_or_expr(source, self.updated_at, "update time")
            if self.updated_at
            else run_at
        )
        return valid_from.cast("timestamp_ntz")

    def require_suitable(self, source: DataFrame) -> None:
        self.key_of(source)
        self.start_of(source, F.lit(None))
        require_columns(self.checked_columns(source), source.columns, "checked")
        if (
            exclude_names(source.columns, (*HISTORY_COLUMNS, CHANGE_TYPE, COMPARED_AT))
            != source.columns
        ):
            raise ConfigError(
                "the source has a column named like one of the history's own"
            )


def is_open() -> Column:
    return column(VALID_TO).isNull()


def build_new_versions(
    source: DataFrame, rule: ChangeRule, run_at: Column
) -> DataFrame:
    """Build an open version for each source row. On the first run, this is the full history."""
    rule.require_suitable(source)
    valid_from = rule.start_of(source, run_at)
    return source.withColumns(_new_version_metadata(rule.key_of(source), valid_from))


def compute_next_history(
    source: DataFrame, history: DataFrame, rule: ChangeRule, run_at: Column
) -> DataFrame:
    """Compute the updated history with a single join, without shuffling closed versions.

    The schema evolves to include new source columns and wider types. Columns are never dropped.
    """
    schema = evolve_schema(history.schema, source.schema, "append_new_columns")
    new = column("_new")
    old = column("_old")
    effective_at = column("_moment")
    new_version = new
    for name, value in _new_version_metadata(
        columns(_key_names("_new", rule)), effective_at
    ).items():
        new_version = new_version.withField(name, value)
    versions = F.array(
        old.withField(VALID_TO, F.when(column("_closes"), effective_at)),
        F.when(column("_opens"), new_version),
    )
    merged_versions = (
        _compare_with_open_versions(source, history, rule, run_at)
        .select(F.explode(versions).alias("_version"))
        .filter("_version IS NOT NULL")
        .select("_version.*")
    )
    return conform_to_schema(history.filter(~is_open()), schema).unionByName(
        merged_versions
    )


def compute_change_set(
    source: DataFrame, history: DataFrame, rule: ChangeRule, run_at: Column
) -> DataFrame:
    """Return the changes a run would make to the history, for review before ``apply_changes``.

    ``insert`` rows are new versions. ``update`` and ``delete`` rows contain the ID and end time of
    the version they close. Every row records the run time in ``scd_compared_at``.
    """
    new = column("_new")
    old = column("_old")
    effective_at = column("_moment")
    change_types = (
        F.when(column("_closes") & column("_opens"), F.lit(["update", "insert"]))
        .when(column("_closes"), F.lit(["delete"]))
        .when(column("_opens"), F.lit(["insert"]))
    )
    key_columns = [
        name for name in as_names(rule.key) if not exclude_names(name, source.columns)
    ]
    is_insert = column(CHANGE_TYPE) == "insert"
    new_id = surrogate_key(*_key_names("_new", rule), effective_at)
    version_id = F.when(is_insert, new_id).otherwise(old[VERSION_ID])
    return (
        _compare_with_open_versions(source, history, rule, run_at)
        .withColumn(CHANGE_TYPE, F.explode(change_types))
        .select(
            CHANGE_TYPE,
            *[F.coalesce(new[name], old[name]).alias(name) for name in key_columns],
            *[
                new[name].alias(name)
                for name in exclude_names(source.columns, rule.key)
            ],
            version_id.alias(VERSION_ID),
            effective_at.alias(UPDATED_AT),
            effective_at.alias(VALID_FROM),
            F.when(~is_insert, effective_at).alias(VALID_TO),
            run_at.cast("timestamp_ntz").alias(COMPARED_AT),
        )
    )


def apply_changes(history: DataFrame, changes: DataFrame, key: Names) -> DataFrame:
    """Apply a change set to the history, closing the referenced versions and inserting new ones.

    This is idempotent: changes that have already been applied are skipped.
    Raises ``StaleChanges`` if a key has had a conflicting change since the set was computed.
    """
    is_insert = column(CHANGE_TYPE) == "insert"
    key = Key(key, history)
    current = history.filter(is_open())
    to_close = changes.filter(~is_insert).select(VERSION_ID, VALID_TO)
    to_close = not_matching(to_close, history, (VERSION_ID, VALID_TO))
    updated_versions = lookup(current.drop(VALID_TO), to_close, VERSION_ID)

    # A reinserted key may reuse the ID of a version that was already closed at the run time.
    end_times = history.groupBy(VERSION_ID).agg(F.max(VALID_TO).alias("_ended"))
    inserts = lookup(
        changes.filter(is_insert),
        end_times.withColumn("_known", F.lit(True)),
        VERSION_ID,
    )
    inserts = key.attach(inserts.filter(~holds(column("_ended") > column(COMPARED_AT))))
    still_open = key.attach(updated_versions.filter(is_open()))

    conflicts = matching(
        inserts.filter("_known IS NULL"), still_open, key.names
    ).select(VERSION_ID)
    stale = (
        not_matching(to_close, current, VERSION_ID)
        .select(VERSION_ID)
        .union(conflicts)
        .first()
    )
    if stale:
        raise StaleChanges(
            f"the history has changed since version {stale[0]} was compared"
        )
    new_versions = key.detach(not_matching(inserts, still_open, key.names))
    return (
        history.filter(~is_open())
        .unionByName(updated_versions)
        .unionByName(
            new_versions.drop(CHANGE_TYPE, COMPARED_AT, "_ended", "_known"),
            allowMissingColumns=True,
        )
    )


def as_of(
    facts: DataFrame, history: DataFrame, key: Names, timestamp: Column
) -> DataFrame:
    """Left join each fact to its key's version valid at ``timestamp`` (a point-in-time join).

    A fact is compared only with versions of the same key, and each run adds at most one per key.
    """
    is_valid = (column(VALID_FROM) <= timestamp) & (
        is_open() | (timestamp < column(VALID_TO))
    )
    return join_on_condition(facts, history, key, is_valid, "left")


def versions_from_observations(
    observations: DataFrame, key: Names, observed_at: str, check_columns: Names
) -> DataFrame:
    """Build a history from unordered observations, which must be unique per key and timestamp.

    An observation opens a version if a checked column differs from the previous observation. Rows
    are first compared within each key and day, then only each day's first and last changes are
    compared across days. This limits skew: a window partition holds at most one day of a hot key,
    or two rows for each of its days.
    """
    check_fields = observations.select(columns(check_columns)).schema
    state = F.col("_state")
    valid_from = F.col(VALID_FROM)
    daily_window = Window.partitionBy(*columns(key), F.to_date(valid_from)).orderBy(
        valid_from
    )
    daily_changes = (
        observations.withColumnRenamed(observed_at, VALID_FROM)
        .withColumn(
            "_state",
            F.struct(
                *[to_comparable(column(f.name), f.dataType) for f in check_fields]
            ),
        )
        .withColumn("_before", F.lag(state).over(daily_window))
        .filter(~state.eqNullSafe(F.col("_before")))
        .withColumn(VALID_TO, F.lead(valid_from).over(daily_window))
    )

    is_first_of_day = F.col("_before").isNull()
    is_interior = ~is_first_of_day & F.col(VALID_TO).isNotNull()
    desc_window = Window.partitionBy(columns(key)).orderBy(valid_from.desc())
    later_rows_window = desc_window.rowsBetween(Window.unboundedPreceding, -1)
    next_change = F.when(F.col("_repeats"), F.col(VALID_TO)).otherwise(valid_from)
    boundary_changes = (
        daily_changes.filter(~is_interior)
        .withColumn(
            "_repeats",
            holds(is_first_of_day & (state == F.lead(state).over(desc_window))),
        )
        .withColumn(
            VALID_TO, F.coalesce(VALID_TO, F.min(next_change).over(later_rows_window))
        )
        .filter(~F.col("_repeats"))
    )
    output_columns = columns(
        [*exclude_names(observations.columns, observed_at), VALID_FROM, VALID_TO]
    )
    return (
        daily_changes.filter(is_interior)
        .select(output_columns)
        .unionByName(boundary_changes.select(output_columns))
    )


def _compare_with_open_versions(
    source: DataFrame, history: DataFrame, rule: ChangeRule, run_at: Column
) -> DataFrame:
    """Full outer join source rows (``_new``) to open versions (``_old``); either may be null.

    ``_closes`` and ``_opens`` flag whether the old version is closed and a new one is opened at
    ``_moment``. Both sides have one row per key, so the join is not skewed.
    """
    rule.require_suitable(source)
    schema = evolve_schema(history.schema, source.schema, "append_new_columns")
    data_schema = StructType(
        [field for field in schema if field.name not in HISTORY_COLUMNS]
    )
    new, old = column("_new"), column("_old")
    new_key = _key_names("_new", rule)
    old_key = _key_names("_old", rule)
    valid_from = column("_start")
    incoming = conform_to_schema(source, data_schema)
    current = conform_to_schema(history.filter(is_open()), schema)
    key = rule.key_of(incoming)
    incoming = incoming.select(
        F.struct(*columns(data_schema.names)), rule.start_of(incoming, run_at), *key
    ).toDF("_new", "_start", *new_key)
    version_struct = F.struct(*columns([*data_schema.names, *HISTORY_COLUMNS]))
    current = current.select(version_struct, *key).toDF("_old", *old_key)

    conditions = [valid_from > old[VALID_FROM]] if rule.updated_at else []
    check_columns = rule.checked_columns(source)
    # A checked column that is missing from the history counts as a change to every row.
    if rule.check is not None and not exclude_names(check_columns, history.columns):
        fields = [
            field
            for field in data_schema
            if not exclude_names(field.name, check_columns)
        ]
        conditions.append(
            any_of(
                is_distinct_from(new[f.name], old[f.name], f.dataType) for f in fields
            )
        )
    is_deleted = new.isNull()
    is_changed = holds(all_of(conditions))

    effective_at = F.when(is_deleted, run_at.cast("timestamp_ntz")).otherwise(
        valid_from
    )
    if rule.updated_at is None:
        out_of_order_error = F.raise_error(
            F.lit("the run is earlier than a version of the history")
        )
        effective_at = F.when(
            effective_at < old[VALID_FROM], out_of_order_error
        ).otherwise(effective_at)
    join_condition = all_of(map(operator.eq, columns(new_key), columns(old_key)))
    return incoming.join(current, join_condition, "full").select(
        new,
        old,
        *new_key,
        effective_at.alias("_moment"),
        (
            old.isNotNull()
            & F.when(is_deleted, rule.hard_deletes).otherwise(is_changed)
        ).alias("_closes"),
        (~is_deleted & (old.isNull() | is_changed)).alias("_opens"),
    )


def _key_names(prefix: str, rule: ChangeRule) -> list[str]:
    return [f"{prefix}_key_{index}" for index in range(len(as_names(rule.key)))]


def _new_version_metadata(
    key: Sequence[Column], valid_from: Column
) -> dict[str, Column]:
    return {
        VERSION_ID: surrogate_key(*key, valid_from),
        UPDATED_AT: valid_from,
        VALID_FROM: valid_from,
        VALID_TO: F.lit(None).cast("timestamp_ntz"),
    }
