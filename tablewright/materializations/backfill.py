"""Backfilling historical data into a table in runs of bounded size."""

import itertools
from collections.abc import Iterator, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.names import column
from tablewright.operators.rows import create_single_row
from tablewright.warehouse import Relation
from tablewright.warehouse.partitioning import PartitionBy


def backfill(
    target: Relation,
    ledger: Relation,
    source_df: DataFrame,
    day_column: str,
    parts: int,
    partition_by: PartitionBy = (),
) -> DataFrame:
    """Append the source in whole days, oldest first, aiming for at least ``1 / parts`` per run.

    Rows with a null day are loaded last, in a separate run. The resume point is read from the
    target, so an interrupted backfill is safe to restart. Runs are planned from daily row counts.
    Returns the ledger: run_no, first_day, last_day, rows_loaded and target_rows.
    """
    day = column(day_column)
    if target.recover() is None:
        target.store(source_df.limit(0), partition_by)
    if ledger.recover() is None:
        ledger.store(_entry(target, 0, {}, 0).limit(0))
    source_counts = _count_rows_by_day(source_df, day)
    target_counts = _count_rows_by_day(target.read(), day)
    run_no, logged_rows, last_logged_day = (
        ledger.read()
        .agg(
            F.count("*"),
            F.zeroifnull(F.max("target_rows")),
            F.unix_date(F.max("last_day")),
        )
        .first()
    )
    run_numbers = itertools.count(run_no + 1)
    target_rows = sum(target_counts.values())

    if target_rows > logged_rows:
        ledger.append(
            _entry(
                target,
                next(run_numbers),
                _filter_days_after(target_counts, last_logged_day),
                target_rows,
            )
        )

    dated_rows = sum(source_counts.values()) - source_counts.get(None, 0)
    pending_counts = _filter_days_after(
        source_counts, max(target_counts.keys() - {None}, default=None)
    )
    if None in target_counts:
        pending_counts.pop(None, None)
    for days in _plan_runs(pending_counts, quota=-(-dated_rows // parts)):
        run_filter = (
            day.isNull()
            if None in days
            else day.between(
                _epoch_day_to_date(min(days)), _epoch_day_to_date(max(days))
            )
        )
        target.append(source_df.filter(run_filter))
        target_rows += sum(days.values())
        ledger.append(_entry(target, next(run_numbers), days, target_rows))
    return ledger.read()


RowCountsByDay = Mapping[int | None, int]


def _count_rows_by_day(df: DataFrame, day: Column) -> dict[int | None, int]:
    return dict(df.groupBy(F.unix_date(day)).count().collect())


def _filter_days_after(
    counts: RowCountsByDay, cutoff: int | None
) -> dict[int | None, int]:
    return {
        day: count
        for day, count in counts.items()
        if None in (day, cutoff) or day > cutoff
    }


def _plan_runs(counts: RowCountsByDay, quota: int) -> Iterator[RowCountsByDay]:
    run, row_count = {}, 0
    for day in sorted(counts.keys() - {None}):
        run[day] = counts[day]
        row_count += counts[day]
        if row_count >= quota:
            yield run
            run, row_count = {}, 0
    if run:
        yield run
    if None in counts:
        yield {None: counts[None]}


def _epoch_day_to_date(day: int | None) -> Column:
    return F.date_from_unix_date(F.lit(day))


def _entry(
    target: Relation, run_no: int, counts: RowCountsByDay, target_rows: int
) -> DataFrame:
    non_null_days = counts.keys() - {None}
    return create_single_row(
        target.spark,
        run_no=run_no,
        first_day=_epoch_day_to_date(min(non_null_days, default=None)),
        last_day=_epoch_day_to_date(max(non_null_days, default=None)),
        rows_loaded=F.lit(sum(counts.values())).cast("bigint"),
        target_rows=F.lit(target_rows).cast("bigint"),
    )
