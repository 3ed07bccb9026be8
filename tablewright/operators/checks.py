"""Data quality checks. Each check finds violations, and its thresholds determine the verdict."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime, timedelta
from typing import ClassVar

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.functions.dates import timestamp_literal
from tablewright.functions.logic import all_of, holds
from tablewright.names import Names, as_names, column, columns
from tablewright.operators.joins import not_matching
from tablewright.operators.rows import union_by_name
from tablewright.operators.snapshots import VALID_FROM, VALID_TO

Reader = Callable[[str], DataFrame]

SEVERITIES = ("error", "warn")
COUNT_ROWS = "count(*)"


@dataclass(frozen=True)
class Thresholds:
    """Warning and error thresholds for a check's violations.

    ``measure`` is a SQL aggregate over at most ``limit`` violations. ``warn_if`` and ``error_if``
    are SQL comparisons applied to it, such as ``!= 0``. A null measure triggers neither.
    """

    measure: str = COUNT_ROWS
    warn_if: str = "!= 0"
    error_if: str = "!= 0"
    limit: int | None = None


@dataclass(frozen=True)
class Check:
    """An assertion about the rows of ``model`` that satisfy ``where``.

    With severity ``warn``, the verdict is never ``error``. With ``keep_offenders``, a warehouse
    run also stores the violations for inspection.
    """

    kind: ClassVar[str]

    model: str
    _: KW_ONLY
    name: str | None = None
    severity: str = "error"
    thresholds: Thresholds = Thresholds()
    where: str | None = None
    keep_offenders: bool = False

    def __post_init__(self) -> None:
        if self.severity not in SEVERITIES:
            raise ConfigError(
                f"severity must be one of {SEVERITIES}, not {self.severity!r}"
            )

    @property
    def test_name(self) -> str:
        return self.name or self.kind

    @property
    def column_name(self) -> str | None:
        return ",".join(as_names(getattr(self, "column", ()))) or None

    @property
    def inputs(self) -> tuple[str, ...]:
        """The models that the check reads."""
        return (self.model,)

    def tested_rows(self, read: Reader) -> DataFrame:
        df = read(self.model)
        return df.filter(self.where) if self.where else df

    def offenders(self, read: Reader) -> DataFrame:
        raise NotImplementedError


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that evaluates each row independently, so multiple checks can share one scan."""

    def offends(self) -> Column:
        raise NotImplementedError

    def offenders(self, read: Reader) -> DataFrame:
        return self.tested_rows(read).filter(self.offends())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Flag rows where the column is null."""

    kind = "not_null"
    column: str

    def offends(self) -> Column:
        return column(self.column).isNull()


@dataclass(frozen=True)
class Never(RowCheck):
    """Flag rows that match a custom SQL condition."""

    kind = "never"
    condition: str

    def offends(self) -> Column:
        return F.expr(self.condition)


@dataclass(frozen=True)
class Unique(Check):
    """Flag duplicate non-null values or tuples, with their row counts in ``n_records``."""

    kind = "unique"
    column: Names

    def offenders(self, read: Reader) -> DataFrame:
        not_null = all_of(col.isNotNull() for col in columns(self.column))
        return _count_by(self.tested_rows(read).filter(not_null), self.column).filter(
            "n_records > 1"
        )


@dataclass(frozen=True)
class AcceptedValues(Check):
    """Flag non-null values that are not in ``values``, with their row counts in ``n_records``."""

    kind = "accepted_values"
    column: str
    values: Sequence[object]

    def offends(self) -> Column:
        return column(self.column).isNotNull() & ~holds(
            column(self.column).isin(*self.values)
        )

    def offenders(self, read: Reader) -> DataFrame:
        return _count_by(self.tested_rows(read).filter(self.offends()), self.column)


@dataclass(frozen=True)
class Relationships(Check):
    """Flag rows whose non-null foreign key has no match in column ``field`` of model ``to``."""

    kind = "relationships"
    column: str
    to: str
    field: str

    @property
    def inputs(self) -> tuple[str, ...]:
        return (self.model, self.to)

    def offenders(self, read: Reader) -> DataFrame:
        child_df = self.tested_rows(read).filter(column(self.column).isNotNull())
        parent_df = read(self.to).select(column(self.field).alias(self.column))
        return not_matching(child_df, parent_df, self.column)

    def offending_values(self, read: Reader) -> DataFrame:
        """Return orphaned keys with ``n_records``, aggregating before the join to avoid skew."""
        values = self.tested_rows(read).select(column(self.column).alias("value"))
        models = {"children": _count_by(values, "value"), "parents": read(self.to)}
        return Relationships("children", "value", "parents", self.field).offenders(
            models.get
        )


@dataclass(frozen=True)
class Fresh(Check):
    """Flag the latest timestamp, as ``newest``, if it is missing or older than ``at - within``.

    ``at`` defaults to the current time. Later timestamps are ignored so that clock skew cannot
    mask a stalled feed.
    """

    kind = "fresh"
    column: str
    within: timedelta
    at: datetime | str | None = None

    def offenders(self, read: Reader) -> DataFrame:
        ts_col = column(self.column)
        as_of = timestamp_literal(self.at)
        latest_df = (
            self.tested_rows(read)
            .filter(ts_col <= as_of)
            .agg(F.max(ts_col).alias("newest"))
        )
        return latest_df.filter(~holds(F.col("newest") >= as_of - F.lit(self.within)))


@dataclass(frozen=True)
class NoOverlap(Check):
    """Flag SCD Type 2 versions that start while another version of the same key is still valid.

    Each window partition holds only one key's versions, and each run adds at most one.
    """

    kind = "no_overlap"
    column: Names

    def offenders(self, read: Reader) -> DataFrame:
        start, end = column(VALID_FROM), column(VALID_TO)
        window = Window.partitionBy(columns(self.column)).orderBy(
            start, end.asc_nulls_last()
        )
        preceding = window.rowsBetween(Window.unboundedPreceding, -1)
        overlaps = F.bool_or(end.isNull()).over(preceding) | (
            F.max(end).over(preceding) > start
        )
        return (
            self.tested_rows(read)
            .filter(start.isNotNull() & (end.isNull() | (start < end)))
            .select(*columns(self.column), start, end, overlaps.alias("_overlaps"))
            .filter("_overlaps")
            .drop("_overlaps")
        )


def run_checks(
    checks: Sequence[Check],
    read: Reader,
    store_violations: Callable[[Check, DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return one report row per check, pass or fail. ``read`` loads a model by name.

    Columns: model_name, column_name, test_name, severity, failures, measure, should_warn,
    should_error and verdict. The report is a single query in which count-only row checks and
    accepted-values checks share one scan per model. ``store_violations`` persists the violations
    of checks that set ``keep_offenders`` and returns the rows to measure.
    """
    if not checks:
        raise ConfigError("there are no checks to run")
    shared_scan_checks: dict[str, list[RowCheck | AcceptedValues]] = defaultdict(list)
    reports = []
    for check in checks:
        should_store = store_violations is not None and check.keep_offenders
        count_only = check.thresholds.measure == COUNT_ROWS and not should_store
        if count_only and isinstance(check, RowCheck | AcceptedValues):
            shared_scan_checks[check.model].append(check)
            continue
        if count_only and isinstance(check, Relationships):
            orphan_count = _apply_limit(F.zeroifnull(F.sum("n_records")), check).alias(
                "measure_0"
            )
            reports.append(
                _build_report(check.offending_values(read).agg(orphan_count), [check])
            )
            continue
        violations = check.offenders(read)
        if check.thresholds.limit is not None:
            violations = violations.limit(check.thresholds.limit)
        if should_store:
            violations = store_violations(check, violations)
        measure = F.expr(check.thresholds.measure).alias("measure_0")
        reports.append(_build_report(violations.agg(measure), [check]))
    for model, model_checks in shared_scan_checks.items():
        counts = [
            _count(check).alias(f"measure_{i}") for i, check in enumerate(model_checks)
        ]
        reports.append(_build_report(read(model).agg(*counts), model_checks))
    verdict = (
        F.when(F.col("should_error") & (F.col("severity") == "error"), "error")
        .when(F.col("should_warn"), "warn")
        .otherwise("pass")
    )
    return union_by_name(reports).withColumn("verdict", verdict)


def find_violations_by_column(df: DataFrame, checks: Sequence[RowCheck]) -> DataFrame:
    """Return each row once per failed check, with ``column_name`` prepended, in a single scan."""
    failed_columns = F.array(
        *[F.when(check.offends(), check.column_name) for check in checks]
    )
    return df.select(
        F.explode(F.array_compact(failed_columns)).alias("column_name"), "*"
    )


def _count_by(df: DataFrame, key: Names) -> DataFrame:
    return df.groupBy(columns(key)).agg(F.count("*").alias("n_records"))


def _count(check: RowCheck | AcceptedValues) -> Column:
    """Build an aggregate that counts the check's violations over the unfiltered model."""
    row_filter = check.where or "true"
    if isinstance(check, AcceptedValues):
        invalid_value = F.when(
            all_of([row_filter, check.offends()]), column(check.column)
        )
        return _apply_limit(F.count_distinct(invalid_value), check)
    return _apply_limit(F.count_if(all_of([check.offends(), row_filter])), check)


def _apply_limit(count: Column, check: Check) -> Column:
    limit = check.thresholds.limit
    return count if limit is None else F.least(count, F.lit(limit))


def _round_away_from_zero(measure: Column) -> Column:
    """Round away from zero to an integer, so a nonzero measure never becomes 0."""
    truncated = measure.cast("bigint")
    exact = measure.cast("double")
    return truncated + F.signum(exact - truncated).cast("bigint")


def _build_report(measures_df: DataFrame, checks: Sequence[Check]) -> DataFrame:
    entries = [
        F.struct(
            F.lit(check.model).alias("model_name"),
            F.lit(check.column_name).cast("string").alias("column_name"),
            F.lit(check.test_name).alias("test_name"),
            F.lit(check.severity).alias("severity"),
            _round_away_from_zero(F.col(f"measure_{i}")).alias("failures"),
            F.col(f"measure_{i}").cast("double").alias("measure"),
            holds(f"measure_{i} {check.thresholds.warn_if}").alias("should_warn"),
            holds(f"measure_{i} {check.thresholds.error_if}").alias("should_error"),
        )
        for i, check in enumerate(checks)
    ]
    return measures_df.select(F.inline(F.array(*entries)))
