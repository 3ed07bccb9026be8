"""Incremental loading of a batch into a target table."""

from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, replace
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructType

from tablewright.errors import ConfigError
from tablewright.functions.logic import all_of
from tablewright.functions.types import get_declared_type, spark_type, with_type
from tablewright.names import Names, as_names, require_columns, exclude_names
from tablewright.operators.incremental import (
    delete_insert,
    drop_stale,
    merge,
    filter_after_high_water_mark,
)
from tablewright.operators.joins import semi_join_batch
from tablewright.operators.keys import Key
from tablewright.operators.rows import latest_per_key, require_unique_key
from tablewright.operators.schema_change import (
    POLICIES,
    conform_to_schema,
    evolve_schema,
)
from tablewright.warehouse import Partition, Relation
from tablewright.warehouse.partitioning import (
    PartitionBy,
    as_partitions,
    with_partition_columns,
)
from tablewright.warehouse.relation import Properties

STRATEGIES = ("append", "delete+insert", "merge", "insert_overwrite")


@dataclass(frozen=True, kw_only=True)
class Incremental:
    """Configuration for incremental loads.

    key               columns or SQL expressions that identify a row; matching is null-safe
    strategy          one of ``STRATEGIES``; defaults to delete+insert with a key, otherwise append
    predicates        SQL conditions that a target row must meet to be replaced or updated
    exclude_columns   for merge, the columns to leave unchanged on matched rows
    update_columns    for merge, the only columns to update on matched rows
    high_water_mark   load only rows beyond the target's maximum value of this column
    lookback          how far before the high-water mark to start, to capture late-arriving rows
    fill_when_empty   if the target is empty and has no high-water mark, load all rows, not none
    latest_by         deduplicate the batch by key, keeping the greatest values of these columns
    never_older_by    drop a row as stale if its target match has greater values of these columns
    on_schema_change  one of ``POLICIES``
    enforce_schema    disable type widening; a value that does not fit fails the load
    partition_by      partitioning for a new table or an existing unpartitioned one
    repeatable        the batch is deterministic and cheap to recompute, so skip staging
    """

    key: Names = ()
    strategy: str | None = None
    predicates: Names = ()
    exclude_columns: Names = ()
    update_columns: Names = ()
    high_water_mark: str | None = None
    lookback: timedelta | int | None = None
    fill_when_empty: bool = True
    latest_by: Names = ()
    never_older_by: Names = ()
    on_schema_change: str = "ignore"
    enforce_schema: bool = False
    partition_by: PartitionBy = ()
    repeatable: bool = False

    def __post_init__(self) -> None:
        if self.strategy not in (None, *STRATEGIES):
            raise ConfigError(
                f"strategy must be one of {STRATEGIES}, not {self.strategy!r}"
            )
        if self.on_schema_change not in POLICIES:
            raise ConfigError(f"on_schema_change must be one of {POLICIES}")
        if self.strategy == "insert_overwrite" and not as_partitions(self.partition_by):
            raise ConfigError("insert_overwrite needs partition_by")
        if self.exclude_columns and self.update_columns:
            raise ConfigError("give exclude_columns or update_columns, not both")
        if (self.exclude_columns or self.update_columns) and self.strategy != "merge":
            raise ConfigError("only the merge strategy updates chosen columns")
        if (self.latest_by or self.never_older_by) and not self.key:
            raise ConfigError("latest_by and never_older_by need a key")
        if self.lookback is not None and not self.high_water_mark:
            raise ConfigError("lookback needs a high_water_mark")

    @property
    def effective_strategy(self) -> str:
        """The resolved strategy. Keyed strategies fall back to append when there is no key."""
        if self.strategy == "insert_overwrite":
            return self.strategy
        return (self.strategy or "delete+insert") if self.key else "append"

    @property
    def is_keyed(self) -> bool:
        return self.effective_strategy in ("delete+insert", "merge")


def load_incremental(
    target: Relation,
    batch_df: DataFrame,
    config: Incremental,
    *,
    full_refresh: bool = False,
    properties: Properties | None = None,
    before_change: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Run one incremental load. A rejected or failed load leaves the data and schema unchanged.

    If the target is missing or is a view, or on a ``full_refresh``, it is created from the batch.
    Otherwise a keyed load scans the target's key columns once, then reads only the files containing
    a match. The ``before_change`` callback receives the batch and the rows of those files.
    """
    key = Key(config.key, batch_df)
    sort_columns = [
        name for name in key.names if not exclude_names(name, batch_df.columns)
    ]
    existing = target.recover()
    if full_refresh or existing is None or existing.kind == "view":
        target.store(
            _deduplicate_batch(batch_df, key, config),
            config.partition_by,
            properties,
            order_by=sort_columns,
        )
        return

    target_df = target.read()
    schema = evolve_schema(
        target_df.schema,
        batch_df.schema,
        config.on_schema_change,
        widen=not config.enforce_schema,
    )
    if config.high_water_mark and not (config.fill_when_empty and target_df.isEmpty()):
        batch_df = filter_after_high_water_mark(
            batch_df, target_df, config.high_water_mark, config.lookback
        )
    unused_columns = exclude_names(
        batch_df.columns, [*schema.names, *as_names(config.latest_by)]
    )
    batch_df = _deduplicate_batch(batch_df.drop(*unused_columns), key, config)
    if config.effective_strategy == "merge":
        config = _resolve_exclude_columns(config, schema.names, batch_df.columns)
    batch_df = key.attach(conform_to_schema(batch_df, schema))

    partition_spec = existing.partitions or as_partitions(config.partition_by)
    needs_rebuild = partition_spec != existing.partitions or not _is_additive_change(
        target_df.schema, schema
    )
    new_fields = [field for field in schema if field.name not in target_df.columns]
    must_stage = _needs_staging(
        config, needs_rebuild, is_shown=before_change is not None
    )
    with (
        target.staged(batch_df) if must_stage else nullcontext(batch_df)
    ) as incoming_df:
        if config.effective_strategy == "merge" and not config.latest_by:
            require_unique_key(incoming_df, key.names, allow_null=True)
        files = (
            []
            if needs_rebuild
            else _find_matching_files(target, incoming_df, key, config)
        )
        existing_df = key.attach(
            conform_to_schema(
                target_df if needs_rebuild else target.read_files(files), schema
            )
        )
        if before_change:
            before_change(key.detach(incoming_df), key.detach(existing_df))
        if config.never_older_by:
            incoming_df = drop_stale(
                incoming_df, existing_df, key.names, config.never_older_by
            )

        if needs_rebuild:
            rebuilt_df = conform_to_schema(
                _apply_batch(
                    existing_df, incoming_df, key.names, config, partition_spec
                ),
                schema,
            )
            merged_properties = {**existing.properties, **(properties or {})}
            target.store(
                rebuilt_df, partition_spec, merged_properties, order_by=sort_columns
            )
        elif config.effective_strategy == "insert_overwrite":
            target.overwrite_partitions(incoming_df, properties, new_columns=new_fields)
        elif config.is_keyed:
            upserted_df = _apply_batch(
                existing_df, incoming_df, key.names, config, partition_spec
            )
            target.replace_files(
                files,
                upserted_df,
                properties,
                new_columns=new_fields,
                order_by=key.names,
            )
        else:
            target.replace_files((), incoming_df, properties, new_columns=new_fields)


def alter_column_type(target: Relation, column_name: str, type_name: str) -> None:
    """Change a column's type, keeping its position. A failed cast leaves the table unchanged."""
    existing = target.recover()
    if existing is None or existing.kind != "table":
        raise ConfigError(f"{target.name} is not a stored table")
    target_df = target.read()
    require_columns(column_name, target_df.columns, "retyped")
    new_type = DataType.fromDDL(spark_type(type_name))
    fields = [
        with_type(f, new_type) if f.name.lower() == column_name.lower() else f
        for f in target_df.schema
    ]
    target.store(
        conform_to_schema(target_df, StructType(fields)),
        existing.partitions,
        existing.properties,
    )


def _deduplicate_batch(batch_df: DataFrame, key: Key, config: Incremental) -> DataFrame:
    if not config.latest_by:
        return batch_df
    return key.detach(latest_per_key(key.attach(batch_df), key.names, config.latest_by))


def _resolve_exclude_columns(
    config: Incremental, target_columns: Names, batch_columns: Names
) -> Incremental:
    """Resolve the columns a merge must not update, including any missing from the batch."""
    require_columns(
        config.exclude_columns or config.update_columns, target_columns, "merge"
    )
    updated = exclude_names(
        config.update_columns or batch_columns, config.exclude_columns
    )
    excluded = {
        *exclude_names(target_columns, updated),
        *exclude_names(target_columns, batch_columns),
    }
    return replace(config, exclude_columns=sorted(excluded), update_columns=())


def _needs_staging(config: Incremental, needs_rebuild: bool, is_shown: bool) -> bool:
    """Return whether the batch is read more than once and may be expensive or non-deterministic."""
    overwrites_by_join = (
        config.effective_strategy == "insert_overwrite" and needs_rebuild
    )
    is_reused = (
        config.is_keyed or is_shown or overwrites_by_join or bool(config.never_older_by)
    )
    is_derived = bool(config.latest_by or config.high_water_mark)
    return is_reused and (is_derived or not config.repeatable)


def _is_additive_change(old_schema: StructType, new_schema: StructType) -> bool:
    new_types = {field.name: get_declared_type(field) for field in new_schema}
    return all(
        new_types.get(field.name) == get_declared_type(field) for field in old_schema
    )


def _find_matching_files(
    target: Relation, batch_df: DataFrame, key: Key, config: Incremental
) -> list[str]:
    if not (config.is_keyed or config.never_older_by):
        return []
    # Target rows excluded by the predicates are still needed to detect stale batch rows.
    scan_filter = all_of(() if config.never_older_by else as_names(config.predicates))
    return target.files_holding(
        lambda df: semi_join_batch(
            key.attach(df.filter(scan_filter)), batch_df, key.names
        )
    )


def _apply_batch(
    existing_df: DataFrame,
    batch_df: DataFrame,
    key: Names,
    config: Incremental,
    partition_spec: Sequence[Partition],
) -> DataFrame:
    predicates = as_names(config.predicates)
    match config.effective_strategy:
        case "append":
            return existing_df.unionByName(batch_df)
        case "insert_overwrite":
            existing_df, batch_df = (
                with_partition_columns(df, partition_spec)
                for df in (existing_df, batch_df)
            )
            return delete_insert(
                existing_df, batch_df, [part.name for part in partition_spec]
            )
        case "delete+insert":
            return delete_insert(existing_df, batch_df, key, predicates)
    return merge(existing_df, batch_df, key, predicates, config.exclude_columns)
