"""Maintaining slowly changing dimension (SCD) Type 2 snapshot tables."""

from contextlib import nullcontext
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.errors import ConfigError, StaleChanges
from tablewright.functions.dates import timestamp_literal
from tablewright.names import exclude_names
from tablewright.operators.joins import matching, semi_join_batch, not_matching
from tablewright.operators.keys import Key
from tablewright.operators.rows import create_single_row, require_unique_key
from tablewright.operators.schema_change import conform_to_schema, evolve_schema
from tablewright.operators.snapshots import (
    HISTORY_COLUMNS,
    VALID_TO,
    ChangeRule,
    is_open,
    compute_next_history,
    build_new_versions,
)
from tablewright.warehouse import Description, Relation
from tablewright.warehouse.partitioning import PartitionBy, as_partitions
from tablewright.warehouse.relation import Properties

_LAST_RUN_PROPERTY = "tablewright.last_run_at"


@dataclass(frozen=True)
class Snapshot(ChangeRule):
    """A ``ChangeRule`` with storage options for its snapshot table.

    partition_by  ``monthly("scd_valid_to")`` lets every run skip closed versions. If only recent
                  keys change, ``monthly("scd_valid_from")`` avoids rewriting old partitions.
    changes_only  the source contains only a few changed rows, so compare only their versions
    verify_key    reject a source with duplicate or null keys; unnecessary if enforced upstream
    repeatable    the source is deterministic and cheap to recompute, so skip staging
    """

    partition_by: PartitionBy = ()
    changes_only: bool = False
    verify_key: bool = True
    repeatable: bool = False

    def __post_init__(self) -> None:
        super().__post_init__()
        if self.changes_only and self.hard_deletes:
            raise ConfigError(
                "a source of changes only cannot tell which rows were deleted"
            )


def take_snapshot(
    target: Relation,
    source_df: DataFrame,
    config: Snapshot,
    run_at: Column | datetime | str | None = None,
    *,
    properties: Properties | None = None,
) -> None:
    """Record the source's state at ``run_at``, which defaults to now. Runs are idempotent.

    If versions are timestamped with the run time, a run earlier than the last one is rejected.
    """
    run_at = run_at if isinstance(run_at, Column) else timestamp_literal(run_at)
    config.require_suitable(source_df)
    existing = target.recover()
    if existing and (
        existing.kind != "table"
        or exclude_names(HISTORY_COLUMNS, target.read().columns)
    ):
        raise ConfigError(f"{target.name} exists and is not a snapshot table")
    if config.updated_at is None:
        properties = {
            **(properties or {}),
            **_build_run_properties(target, existing, run_at),
        }

    is_reused = config.verify_key or (config.changes_only and existing is not None)
    must_stage = is_reused and not config.repeatable
    with (
        target.staged(source_df) if must_stage else nullcontext(source_df)
    ) as incoming_df:
        if config.verify_key:
            key = Key(config.key, incoming_df)
            require_unique_key(key.attach(incoming_df), key.names, allow_null=False)
        if existing is None:
            target.store(
                build_new_versions(incoming_df, config, run_at),
                config.partition_by,
                properties,
            )
        else:
            _update_snapshot(
                target, existing, incoming_df, config, run_at, properties or {}
            )


def _build_run_properties(
    target: Relation, existing: Description | None, run_at: Column
) -> Properties:
    last_run_at = existing.properties.get(_LAST_RUN_PROPERTY) if existing else None
    run_at = run_at.cast("timestamp_ntz")
    is_early = run_at < F.lit(last_run_at).cast("timestamp_ntz")
    run = create_single_row(
        target.spark, time=run_at.cast("string"), is_early=is_early
    ).first()
    if run.is_early:
        raise StaleChanges(
            f"{target.name} has a run at {last_run_at}, which is after {run.time}"
        )
    return {_LAST_RUN_PROPERTY: run.time} if run.time else {}


def _update_snapshot(
    target: Relation,
    existing: Description,
    source_df: DataFrame,
    config: Snapshot,
    run_at: Column,
    properties: Properties,
) -> None:
    target_df = target.read()
    key = Key(config.key, source_df)
    schema = evolve_schema(target_df.schema, source_df.schema, "append_new_columns")
    keyed_source_df = key.attach(source_df)

    def apply_changes(history_df: DataFrame) -> DataFrame:
        if not config.changes_only:
            return compute_next_history(source_df, history_df, config, run_at)
        matched_df, unmatched_df = (
            key.detach(join_fn(key.attach(history_df), keyed_source_df, key.names))
            for join_fn in (matching, not_matching)
        )
        return conform_to_schema(unmatched_df, schema).unionByName(
            compute_next_history(source_df, matched_df, config, run_at)
        )

    def find_affected_versions(history_df: DataFrame) -> DataFrame:
        current_df = key.attach(history_df.filter(is_open()))
        return (
            semi_join_batch(current_df, keyed_source_df, key.names)
            if config.changes_only
            else current_df
        )

    partition_spec = existing.partitions or as_partitions(config.partition_by)
    if schema != target_df.schema or partition_spec != existing.partitions:
        target.store(
            apply_changes(target_df),
            partition_spec,
            {**existing.properties, **properties},
        )
    elif [part.source for part in partition_spec] == [
        VALID_TO
    ] and not config.changes_only:
        # All open versions are in one partition, so their files can be found without a scan.
        null_valid_to_df = create_single_row(
            target.spark, **{VALID_TO: F.lit(None).cast("timestamp_ntz")}
        )
        files = target.files_near(null_valid_to_df)
        target.replace_files(files, apply_changes(target.read_files(files)), properties)
    else:
        target.rewrite(apply_changes, find_affected_versions, properties)
