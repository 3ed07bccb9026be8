"""Streaming sinks that keep warehouse tables up to date.

The tables are the only state. There is no watermark, so late rows are never dropped, and no state
store that grows with the feed. Spark can replay a micro-batch after a restart, so every sink is
idempotent: processing the same micro-batch twice produces the same tables.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewright.errors import ConfigError
from tablewright.functions.logic import all_of
from tablewright.materializations.incremental import Incremental, load_incremental
from tablewright.materializations.summaries import Summary
from tablewright.names import Names, as_names, column, columns, exclude_names
from tablewright.operators.joins import semi_join_batch, not_matching
from tablewright.operators.snapshots import versions_from_observations
from tablewright.warehouse import Relation, Warehouse, monthly
from tablewright.warehouse.partitioning import PartitionBy
from tablewright.warehouse.relation import Transform

Sink = Callable[[Relation, DataFrame, int], None]

_MICRO_BATCH_PROPERTY = "tablewright.last_micro_batch"


def start_stream(
    stream: DataFrame, target: Relation, sink: Sink, every: str | None = None
) -> StreamingQuery:
    """Stream into ``target`` at a trigger interval such as ``"5 minutes"``, or until caught up.

    The checkpoint is stored in the warehouse alongside the table, so a restart resumes from it.
    """
    warehouse = target.warehouse

    def write_batch(rows: DataFrame, number: int) -> None:
        sink(Warehouse(rows.sparkSession, warehouse.schema)[target.name], rows, number)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.foreachBatch(write_batch)
        .option(
            "checkpointLocation", f"{warehouse.location()}/_checkpoints/{target.name}"
        )
        .trigger(**trigger)
        .start()
    )


def catch_up(stream: DataFrame, target: Relation, sink: Sink) -> DataFrame:
    """Process all data that has arrived since the last run and return the target table."""
    start_stream(stream, target, sink).awaitTermination()
    # The stream wrote through a separate session, so this session's cached file listings are stale.
    for name in target.warehouse.names():
        target.spark.catalog.refreshTable(target.warehouse[name].sql_name)
    if target.describe() is None:
        sink(target, target.spark.createDataFrame([], stream.schema).limit(0), -1)
    return target.read()


@dataclass(frozen=True)
class AppendOnce:
    """Appends rows deduplicated by ``key``. Rows with the same key are assumed to be identical.

    Duplicates share a partition, so only the partitions that a micro-batch touches are scanned.
    """

    key: Names
    partition_by: PartitionBy = ()

    def __call__(self, target: Relation, rows: DataFrame, number: int) -> None:
        new_df = rows.dropDuplicates(list(as_names(self.key)))
        if target.recover() is not None:
            existing_df = semi_join_batch(target.read_near(rows), rows, self.key)
            new_df = not_matching(new_df, existing_df, self.key, nulls_match=True)
        load_incremental(target, new_df, Incremental(partition_by=self.partition_by))


@dataclass(frozen=True)
class UpsertLatest:
    """Upserts the row with the greatest ``order_by`` for each key, regardless of arrival order.

    Rows with a null key are quarantined in ``<table>_set_aside``, deduplicated by ``delivery_key``.
    """

    key: Names
    order_by: Names
    delivery_key: Names
    partition_by: PartitionBy = ()

    def __call__(self, target: Relation, rows: DataFrame, number: int) -> None:
        has_key = all_of(key_col.isNotNull() for key_col in columns(self.key))
        quarantine = target.warehouse[f"{target.name}_set_aside"]
        AppendOnce(self.delivery_key)(quarantine, rows.filter(~has_key), number)
        config = Incremental(
            key=self.key,
            latest_by=self.order_by,
            never_older_by=self.order_by,
            partition_by=self.partition_by,
        )
        load_incremental(target, rows.filter(has_key), config)


@dataclass(frozen=True)
class RecomputeGroups:
    """Appends rows to ``<table>_detail`` and recomputes the affected groups."""

    landing: AppendOnce
    group_by: Names
    summarize: Transform
    partition_by: PartitionBy = ()

    def __call__(self, target: Relation, rows: DataFrame, number: int) -> None:
        detail = target.warehouse[f"{target.name}_detail"]
        self.landing(detail, rows, number)
        summary = Summary(
            target,
            detail,
            self.group_by,
            lambda df, _: self.summarize(df),
            self.partition_by,
        )
        summary.refresh(rows)


def track_history(
    key: Names, observed_at: str, check_columns: Names, partition_by: PartitionBy = ()
) -> RecomputeGroups:
    """Return an SCD Type 2 sink that rewrites only the files containing a micro-batch's keys.

    All observations are retained, partitioned by month, because a late-arriving one can split a
    validity interval that appeared unchanged.
    """
    return RecomputeGroups(
        AppendOnce((*as_names(key), observed_at), monthly(observed_at)),
        key,
        lambda df: versions_from_observations(df, key, observed_at, check_columns),
        partition_by,
    )


@dataclass(frozen=True)
class AccumulateCounters:
    """Adds each micro-batch's counters, computed per ``key`` by ``count``, to the stored totals.

    The micro-batch ID is committed with the totals, so a replayed batch is not double-counted.
    """

    key: Names
    count: Transform

    def __call__(self, target: Relation, rows: DataFrame, number: int) -> None:
        existing = target.recover()
        counters = self.count(rows)
        if existing is not None:
            last_batch_id = int(existing.properties[_MICRO_BATCH_PROPERTY])
            if number == last_batch_id:
                return
            if number < last_batch_id:
                raise ConfigError(f"{target.name} is ahead of its stream's checkpoint")
            sums = [
                F.sum(column(n)).alias(n)
                for n in exclude_names(counters.columns, self.key)
            ]
            counters = (
                target.read()
                .unionByName(counters)
                .groupBy(columns(self.key))
                .agg(*sums)
            )
        target.store(counters, properties={_MICRO_BATCH_PROPERTY: str(number)})
