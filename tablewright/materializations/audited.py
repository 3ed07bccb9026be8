"""Batch loading of a feed with a data quality gate and an audit ledger."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError
from tablewright.functions.logic import Expression, expression
from tablewright.materializations.incremental import Incremental, load_incremental
from tablewright.names import column
from tablewright.operators.rows import create_single_row
from tablewright.sources.batches import LAST_BATCH_PROPERTY, pending_batches
from tablewright.warehouse import Relation
from tablewright.warehouse.relation import Transform

LEDGER_METRICS = {
    "batch_rows": "bigint",
    "failures": "bigint",
    "verdict": "string",
    "rows_before": "bigint",
    "rows_deleted": "bigint",
    "rows_inserted": "bigint",
    "rows_after": "bigint",
}

_ROWS_BEFORE_PROPERTY = "tablewright.rows_before_last_batch"


@dataclass(frozen=True, eq=False)
class QualityGate:
    """Rejects a batch if the fraction of rows matching ``offends`` exceeds ``tolerated``."""

    offends: Expression
    tolerated: Fraction = Fraction(0)

    def assess(self, df: DataFrame, row_count: int) -> tuple[int, str]:
        failures = df.filter(expression(self.offends)).count()
        if failures == 0:
            return failures, "pass"
        return failures, "error" if failures > self.tolerated * row_count else "warn"


def load_audited(
    target: Relation,
    ledger: Relation,
    feed: DataFrame,
    batch_column: str,
    config: Incremental,
    gate: QualityGate | None = None,
    prepare: Transform | None = None,
) -> DataFrame:
    """Load each batch not yet in the ledger into an existing table, and return the ledger.

    ``prepare`` is a one-to-one row transform applied before loading. A rejected batch leaves the
    target unchanged, and later batches still run. Each load commits its batch label and the
    previous row count with its data, so a job restarted at any point produces the same ledger.
    """
    if (
        config.effective_strategy == "merge"
        or config.high_water_mark
        or config.latest_by
    ):
        raise ConfigError(
            "the ledger accounts only for loads that insert their whole batch"
        )
    if ledger.recover() is None:
        metric_columns = [
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in LEDGER_METRICS.items()
        ]
        ledger.store(feed.select(column(batch_column), *metric_columns).limit(0))
    existing = target.recover()
    rows_after = target.read().count()
    for batch in pending_batches(feed, batch_column, ledger):
        rows_before = rows_after
        failures, verdict = gate.assess(batch.rows, batch.size) if gate else (0, "pass")
        if existing.properties.get(LAST_BATCH_PROPERTY) == batch.label:
            rows_before = int(existing.properties[_ROWS_BEFORE_PROPERTY])
        elif verdict != "error":
            checkpoint = {**batch.progress, _ROWS_BEFORE_PROPERTY: str(rows_before)}
            batch_df = prepare(batch.rows) if prepare else batch.rows
            load_incremental(target, batch_df, config, properties=checkpoint)
            rows_after = target.read().count()
        rows_inserted = 0 if verdict == "error" else batch.size
        ledger_entry = create_single_row(
            target.spark,
            **{batch_column: batch.value},
            batch_rows=batch.size,
            failures=failures,
            verdict=verdict,
            rows_before=rows_before,
            rows_deleted=rows_before + rows_inserted - rows_after,
            rows_inserted=rows_inserted,
            rows_after=rows_after,
        )
        ledger.append(ledger_entry, batch.progress)
    return ledger.read()
