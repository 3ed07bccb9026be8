"""Read and write operations for a single table or view.

Parquet tables do not support ``MERGE``, ``DELETE`` or transactions. New rows are therefore written
once to an internal table in the same schema, and published by renaming when the write completes:

``<name>__tw_build_<id>``  holds in-progress output, uncommitted until it is renamed
``<name>__tw_backup``      holds the previous table between the two renames of a swap
``<name>__tw_new``         marks a new table whose partitions may not be registered yet
``<name>__tw_undo``        holds replaced files for rollback until the write commits
``<name>__tw_stage_<id>``  holds a staged batch that is read more than once

A write that raises leaves the previous rows, columns and properties intact. If a write is killed,
``Relation.read`` still returns a consistent table, and ``Relation.recover`` rolls back the changes.
Each relation is assumed to have one writer at a time. Files are only deleted through the catalog.
"""

import json
import logging
import posixpath
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import TYPE_CHECKING
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.types import StructField

from tablewright.errors import ConfigError
from tablewright.files import list_files, move_files, qualify_path
from tablewright.names import (
    Names,
    columns,
    quote,
    quote_text,
    require_columns,
    exclude_names,
)
from tablewright.warehouse.partitioning import (
    Partition,
    PartitionBy,
    PartitionValues,
    repartition_for_write,
    as_partitions,
    derived_columns,
    build_partition_filter,
    collect_partition_values,
    values_in_folder_name,
    with_partition_columns,
    drop_derived_columns,
)
from tablewright.warehouse.statements import (
    column_list,
    pairs,
    partition_clause,
    table_definition,
)

if TYPE_CHECKING:
    from tablewright.warehouse.schema import Warehouse

Properties = Mapping[str, str]
Transform = Callable[[DataFrame], DataFrame]

_INTERNAL_NAME_PATTERN = re.compile(
    r"(?P<owner>\w+)__tw_(?:backup|new|undo|pending|(?P<unfinished>build|stage)_[0-9a-f]{12})"
)
_FILE_COLUMN = "__tw_file"
_LAST_WRITE_PROPERTY = "tablewright.last_write"
_PARTITIONS_PER_STATEMENT = 100

log = logging.getLogger(__name__)


def is_internal_name(name: str) -> bool:
    return _INTERNAL_NAME_PATTERN.fullmatch(name) is not None


@dataclass(frozen=True)
class Description:
    """Catalog metadata for a relation. ``kind`` is ``table`` or ``view``."""

    kind: str
    partitions: tuple[Partition, ...]
    properties: Properties
    location: str | None
    attached: bool
    column_count: int
    last_write: str | None


class Relation:
    """A reference to a warehouse table or view, which may not exist yet.

    Every write is atomic and accepts ``properties``: table properties that are committed
    with the data, such as the last batch loaded.
    """

    def __init__(self, warehouse: "Warehouse", name: str):
        if not re.fullmatch(r"\w+", name, re.ASCII):
            raise ConfigError(
                f"{name!r}: relation names hold only letters, digits and underscores"
            )
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.name = name.lower()
        self.sql_name = f"{quote(warehouse.schema)}.{quote(self.name)}"

    def describe(self) -> Description | None:
        """Return the catalog metadata, or ``None`` if the relation does not exist."""
        return self._entry() if self._exists() else None

    def read(self) -> DataFrame:
        """Read the last committed data. Call again after each write, as old files are deleted."""
        backup = self._working("backup")
        undo = self._working("undo")
        if undo._exists() and (write_id := self._unfinished_write()):
            unchanged_df = self._read_folder(
                f"NOT startswith({_FILE_COLUMN}.file_name, '{write_id}')"
            )
            return unchanged_df.union(undo._read_folder())
        if backup._exists() and not self._exists():
            return backup._read_folder()
        if (
            backup._exists() or self._working("new")._exists()
        ) and self._entry().partitions:
            return self._read_folder()
        return drop_derived_columns(self.spark.table(self.sql_name))

    def sql_rows(self) -> str:
        """Return a table name or subquery for a ``FROM`` clause, with the columns of ``read``."""
        derived_cols = derived_columns(self.spark.table(self.sql_name))
        if not derived_cols:
            return self.sql_name
        return f"(SELECT * EXCEPT ({', '.join(map(quote, derived_cols))}) FROM {self.sql_name})"

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read the table, pruned to the partitions that could contain rows matching ``df``."""
        prunable = [
            p
            for p in self._entry().partitions
            if not exclude_names(p.source, df.columns)
        ]
        return (
            self._read_partitions(prunable, collect_partition_values(df, prunable))
            if prunable
            else self.read()
        )

    def files_near(self, df: DataFrame) -> list[str]:
        """List the files that ``read_near`` would read, relative to the table location."""
        return self._relative(self.read_near(df).inputFiles())

    def files_holding(self, row_filter: Transform) -> list[str]:
        """List the files with rows selected by ``row_filter``, a filter or semi-join, in one scan.

        Collects one path per matching file, so never more than Spark itself lists for the scan.
        """
        table_df = self._rows_and_files()
        paths_df = (
            row_filter(
                table_df.withColumn(_FILE_COLUMN, table_df[_FILE_COLUMN].file_path)
            )
            .select(_FILE_COLUMN)
            .distinct()
        )
        return self._relative(path for (path,) in paths_df.collect())

    def read_files(self, files: Sequence[str]) -> DataFrame:
        table_df = self.spark.table(self.sql_name)
        location = self._entry().location
        visible_df = drop_derived_columns(table_df)
        if not files:
            return visible_df.limit(0)
        reader = self.spark.read.schema(table_df.schema).option("basePath", location)
        paths = [
            re.sub(r"[][{}*?\\]", r"\\\g<0>", f"{location}/{name}") for name in files
        ]
        return reader.parquet(*paths).select(columns(visible_df.columns))

    def recover(self) -> Description | None:
        """Roll back any interrupted write, drop orphaned tables and return the catalog metadata."""
        table_names = set(self.warehouse.all_names(self.name))
        backup, new_marker, undo = map(self._working, ("backup", "new", "undo"))
        if backup.name in table_names and self.name not in table_names:
            self._mark_as_new()
            backup._rename(self)
            table_names = table_names - {backup.name} | {self.name, new_marker.name}
        for marker in (backup, new_marker):
            if marker.name in table_names:
                self._sync_partitions(
                    self._entry().partitions if self.name in table_names else ()
                )
                marker._drop_table()
        if undo.name in table_names:
            if write_id := self._unfinished_write():
                self._undo(write_id)
            undo._drop_table()
        for name in table_names - self.warehouse.staged_names:
            match = _INTERNAL_NAME_PATTERN.fullmatch(name)
            if match and match["owner"] == self.name and match["unfinished"]:
                self.warehouse[name]._drop_table()
        existing = self._entry() if self.name in table_names else None
        if existing and existing.kind == "table" and not existing.attached:
            # The cached file listing may be stale if another session has written to the table.
            self.spark.catalog.refreshTable(self.sql_name)
        return existing

    def store(
        self,
        df: DataFrame,
        partition_by: PartitionBy = (),
        properties: Properties | None = None,
        *,
        order_by: Names = (),
    ) -> DataFrame:
        """Save ``df`` as a table, replacing any existing relation only after the write completes.

        ``df`` may read from the table it replaces. Set ``order_by`` to the key used by later loads
        so that they rewrite fewer files. Returns the saved table as a DataFrame.
        """
        existing = self.recover()
        partitions = as_partitions(partition_by)
        build_table = self._write_new("build", df, partitions, properties, order_by)
        self._swap(existing, build_table, partitions)
        return self.read()

    def store_view(
        self, query: str, arguments: Mapping[str, object] | None = None
    ) -> None:
        """Save a query as a view. The existing relation is kept if the query does not compile."""
        existing = self.recover()
        replaces_table = existing is not None and existing.kind == "table"
        if replaces_table:
            self._rename(self._working("backup"), existing.partitions)
        try:
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {self.sql_name} AS\n{query}",
                dict(arguments or {}),
            )
        finally:
            if replaces_table:
                self.recover()

    def attach(self, path: str) -> None:
        """Register Parquet files as a read-only external table without copying them."""
        location = quote_text(qualify_path(self.spark, path))
        existing = self.recover()
        if existing is not None:
            if not existing.attached:
                raise ConfigError(
                    f"{self.name} is already the name of a {existing.kind}"
                )
            self._drop_table()
        self.spark.sql(
            f"CREATE TABLE {self.sql_name} USING parquet LOCATION {location}"
        )
        self._sync_partitions(self._entry().partitions)

    def append(self, df: DataFrame, properties: Properties | None = None) -> None:
        """Append ``df``, matching columns by name and leaving existing rows unchanged."""
        self.replace_files((), df, properties)

    def overwrite_partitions(
        self,
        df: DataFrame,
        properties: Properties | None = None,
        *,
        new_columns: Sequence[StructField] = (),
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        table_info = self._writable()
        if not table_info.partitions:
            raise ConfigError(f"{self.name} has no partitions to overwrite")
        with self._patching(table_info, df, new_columns) as build_table:
            folders = _parent_folders(build_table._files())
            existing_df = self._read_partitions(
                table_info.partitions, [*map(values_in_folder_name, folders)]
            )
            existing_files = self._relative(existing_df.inputFiles())
            old_files = [
                name for name in existing_files if posixpath.dirname(name) in folders
            ]
            self._exchange_files(
                table_info, build_table, old_files, properties, new_columns
            )

    def replace_files(
        self,
        files: Sequence[str],
        df: DataFrame,
        properties: Properties | None = None,
        *,
        new_columns: Sequence[StructField] = (),
        order_by: Names = (),
    ) -> None:
        """Replace the given data files with ``df``, which may read from this table.

        ``new_columns`` are added in the same commit and read as null from the remaining files.
        """
        table_info = self._writable()
        with self._patching(table_info, df, new_columns, order_by) as build_table:
            self._exchange_files(
                table_info, build_table, files, properties, new_columns
            )

    def rewrite(
        self,
        transform: Transform,
        row_filter: Transform,
        properties: Properties | None = None,
        *,
        order_by: Names = (),
    ) -> None:
        """Apply ``transform`` to the table, rewriting only the affected files (copy-on-write).

        ``row_filter`` selects the rows that the transform may modify or needs to read. Only files
        containing such rows are passed to ``transform`` and replaced.
        """
        self._writable()
        files = self.files_holding(row_filter)
        self.replace_files(
            files, transform(self.read_files(files)), properties, order_by=order_by
        )

    def compact(self, condition: str = "true") -> None:
        """Compact the small files left by appends, limited to files with rows matching ``condition``."""
        self.rewrite(lambda df: df.hint("rebalance"), lambda df: df.filter(condition))

    def set_properties(self, properties: Properties | None) -> None:
        if properties:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} SET TBLPROPERTIES {pairs(properties)}"
            )

    @contextmanager
    def staged(
        self, df: DataFrame, partition_by: PartitionBy = ()
    ) -> Iterator[DataFrame]:
        """Materialize ``df`` in a staging table that is dropped when the context exits.

        Unlike a cache, the table returns the same rows even if an executor is lost.
        """
        staging_table = self._write_new("stage", df, as_partitions(partition_by), None)
        self.warehouse.staged_names.add(staging_table.name)
        try:
            yield staging_table.read()
        finally:
            self.warehouse.staged_names.discard(staging_table.name)
            staging_table._discard()

    def drop(self) -> None:
        existing = self.recover()
        if existing:
            self.spark.sql(f"DROP {existing.kind} {self.sql_name}")

    def _exists(self) -> bool:
        return self.spark.catalog.tableExists(self.sql_name)

    def _entry(self) -> Description:
        (row,) = self.spark.sql(f"DESCRIBE EXTENDED {self.sql_name} AS JSON").collect()
        metadata = json.loads(row.json_metadata)
        comments = {
            field["name"]: field.get("comment") for field in metadata["columns"]
        }
        properties = metadata.get("table_properties", {})
        last_write = properties.pop(_LAST_WRITE_PROPERTY, None)
        return Description(
            kind="view" if metadata["type"] == "VIEW" else "table",
            partitions=tuple(
                Partition.from_catalog(name, comments[name])
                for name in metadata.get("partition_columns", ())
            ),
            properties=properties,
            location=metadata.get("location"),
            attached=metadata["type"] == "EXTERNAL",
            column_count=len(comments),
            last_write=last_write,
        )

    def _writable(self) -> Description:
        existing = self.recover()
        if existing is None or existing.kind != "table" or existing.attached:
            raise ConfigError(f"{self.name} is not a stored table")
        return existing

    def _read_partitions(
        self,
        partitions: Sequence[Partition],
        partition_values: Sequence[PartitionValues],
    ) -> DataFrame:
        table_df = self.spark.table(self.sql_name)
        return drop_derived_columns(
            table_df.filter(build_partition_filter(partitions, partition_values))
        )

    def _read_folder(self, condition: str = "true") -> DataFrame:
        return self._rows_and_files().filter(condition).drop(_FILE_COLUMN)

    def _rows_and_files(self) -> DataFrame:
        """Read the files directly, bypassing the catalog's partition list, and add file metadata.

        This also gives the optimizer the data size, which the catalog lacks for partitioned tables.
        """
        table_df = self.spark.table(self.sql_name)
        df = self.spark.read.schema(table_df.schema).parquet(self._entry().location)
        file_metadata = df.metadataColumn("_metadata").alias(_FILE_COLUMN)
        return df.select(
            *columns(drop_derived_columns(table_df).columns), file_metadata
        )

    def _files(self) -> list[str]:
        return self._relative(self.spark.table(self.sql_name).inputFiles())

    def _relative(self, uris: Iterable[str]) -> list[str]:
        depth = len(self._entry().partitions) + 1
        return sorted(unquote("/".join(uri.split("/")[-depth:])) for uri in uris)

    def _working(self, role: str) -> "Relation":
        return self.warehouse[f"{self.name}__tw_{role}"]

    def _create(
        self, role: str, definition: str, properties: Properties | None
    ) -> "Relation":
        """Create an empty internal table up front so that the catalog tracks partial writes."""
        internal_table = self._working(role)
        if properties:
            definition += f" TBLPROPERTIES {pairs(properties)}"
        self.spark.sql(f"CREATE TABLE {internal_table.sql_name} {definition}")
        return internal_table

    def _fill(
        self, df: DataFrame, partitions: Sequence[Partition], order_by: Names
    ) -> None:
        target_cols = columns(self.spark.table(self.sql_name).columns)
        repartitioned_df = repartition_for_write(df, partitions, order_by)
        repartitioned_df.select(target_cols).write.insertInto(self.sql_name)

    def _write_new(
        self,
        role: str,
        df: DataFrame,
        partitions: Sequence[Partition],
        properties: Properties | None,
        order_by: Names = (),
    ) -> "Relation":
        """Write ``df`` to a new internal table created from its schema."""
        require_columns([part.source for part in partitions], df.columns, "partition")
        fields = with_partition_columns(df, partitions).schema.fields
        internal_table = self._create(
            _with_unique_suffix(role), table_definition(fields, partitions), properties
        )
        try:
            internal_table._fill(df, partitions, order_by)
        except Exception:
            internal_table._discard()
            raise
        return internal_table

    def _swap(
        self,
        existing: Description | None,
        build_table: "Relation",
        partitions: Sequence[Partition],
    ) -> None:
        """Replace this relation with ``build_table``. Renaming the build table is the commit point."""
        cleanup_table = None
        try:
            if existing and existing.kind == "table":
                cleanup_table = self._working("backup")
                self._rename(cleanup_table, existing.partitions)
            else:
                cleanup_table = self._mark_as_new() if partitions else None
                if existing:
                    self.spark.sql(f"DROP VIEW {self.sql_name}")
            build_table._rename(self, partitions)
            if cleanup_table:
                cleanup_table._drop_table()
        except Exception as error:
            was_published = not build_table._exists()
            self.recover()
            if not was_published:
                raise
            log.warning("%s was published at the second attempt: %s", self.name, error)

    def _mark_as_new(self) -> "Relation":
        marker = self._working("new")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {marker.sql_name} (unused INT) USING parquet"
        )
        return marker

    @contextmanager
    def _patching(
        self,
        table_info: Description,
        df: DataFrame,
        new_columns: Sequence[StructField],
        order_by: Names = (),
    ) -> Iterator["Relation"]:
        """Write ``df`` to a build table with this table's definition; roll back if the block fails."""
        try:
            build_table = self._create(
                _with_unique_suffix("build"), f"LIKE {self.sql_name}", None
            )
            build_table._add_columns(new_columns)
            build_table._fill(df, table_info.partitions, order_by)
            yield build_table
        except Exception:
            self.recover()
            raise
        build_table._discard()
        self._working("undo")._discard()

    def _exchange_files(
        self,
        table_info: Description,
        build_table: "Relation",
        old_files: Sequence[str],
        properties: Properties | None,
        new_columns: Sequence[StructField],
    ) -> None:
        """Replace ``old_files`` with the build table's files, prefixed with the write ID.

        The write commits once the table records its ID and has all its columns. Until then ``_undo``
        can roll back every step. Columns are added last because they cannot be dropped.
        """
        write_id = _with_unique_suffix("write")
        new_files = build_table._files()
        undo_properties = {
            "write": write_id,
            "column_count": str(table_info.column_count + len(new_columns)),
            "previous": json.dumps(table_info.properties),
        }
        undo = self._create("undo", f"LIKE {self.sql_name}", undo_properties)
        try:
            move_files(
                self.spark, old_files, table_info.location, undo._entry().location
            )
            move_files(
                self.spark,
                new_files,
                build_table._entry().location,
                table_info.location,
                f"{write_id}_",
            )
        finally:
            self.spark.catalog.refreshTable(self.sql_name)
        self._add_partitions(
            table_info.partitions,
            _parent_folders(new_files) - _parent_folders(old_files),
        )
        self.set_properties({**(properties or {}), _LAST_WRITE_PROPERTY: write_id})
        self._add_columns(new_columns)

    def _unfinished_write(self) -> str | None:
        table_info = self._entry()
        undo_properties = self._working("undo")._entry().properties
        current_state = (table_info.last_write, str(table_info.column_count))
        return (
            None
            if current_state
            == (undo_properties["write"], undo_properties["column_count"])
            else undo_properties["write"]
        )

    def _undo(self, write_id: str) -> None:
        """Roll back a write. Every step is idempotent, so an interrupted rollback can be retried."""
        table_info = self._entry()
        undo_info = self._working("undo")._entry()
        table_files = list_files(self.spark, table_info.location)
        uncommitted_files = [
            name
            for name in table_files
            if posixpath.basename(name).startswith(write_id)
        ]
        build_table = self._create(
            _with_unique_suffix("build"), f"LIKE {self.sql_name}", None
        )
        move_files(
            self.spark,
            uncommitted_files,
            table_info.location,
            build_table._entry().location,
        )
        move_files(
            self.spark,
            list_files(self.spark, undo_info.location),
            undo_info.location,
            table_info.location,
        )
        previous_properties = json.loads(undo_info.properties["previous"])
        if added_keys := table_info.properties.keys() - previous_properties.keys():
            quoted_keys = ", ".join(map(quote_text, added_keys))
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} UNSET TBLPROPERTIES ({quoted_keys})"
            )
        self.set_properties(previous_properties)
        build_table._drop_table()

    def _add_columns(self, fields: Sequence[StructField]) -> None:
        if fields:
            self.spark.sql(
                f"ALTER TABLE {self.sql_name} ADD COLUMNS {column_list(fields)}"
            )

    def _add_partitions(
        self, partitions: Sequence[Partition], folders: Iterable[str]
    ) -> None:
        clauses = [
            partition_clause(partitions, values_in_folder_name(name))
            for name in folders
        ]
        for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
            batch = " ".join(clauses[start : start + _PARTITIONS_PER_STATEMENT])
            self.spark.sql(f"ALTER TABLE {self.sql_name} ADD IF NOT EXISTS {batch}")

    def _rename(self, target: "Relation", partitions: Sequence[Partition] = ()) -> None:
        self.spark.sql(f"ALTER TABLE {self.sql_name} RENAME TO {target.sql_name}")
        target._sync_partitions(partitions)

    def _sync_partitions(self, partitions: Sequence[Partition]) -> None:
        """Sync the catalog's partition metadata with the table's partition directories.

        After a rename, the catalog can still point to the old directories. The table would read as
        empty, and dropping it would delete the data of any table that now has its old name.
        """
        if partitions:
            self.spark.sql(f"MSCK REPAIR TABLE {self.sql_name} SYNC PARTITIONS")

    def _drop_table(self) -> None:
        self.spark.sql(f"DROP TABLE IF EXISTS {self.sql_name}")

    def _discard(self) -> None:
        """Drop an internal table, logging errors so that cleanup cannot fail a committed write."""
        try:
            self._drop_table()
        except Exception as error:
            log.warning("%s is left for the next write to drop: %s", self.name, error)


def _with_unique_suffix(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def _parent_folders(files: Iterable[str]) -> set[str]:
    return {posixpath.dirname(name) for name in files} - {""}
