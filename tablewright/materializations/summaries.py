"""Incremental maintenance of a summary table derived from a detail table."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tablewright.errors import ConfigError
from tablewright.materializations.incremental import Incremental, load_incremental
from tablewright.names import Names, columns
from tablewright.operators.joins import matching, semi_join_batch, not_matching
from tablewright.operators.keys import Key
from tablewright.warehouse import Relation
from tablewright.warehouse.partitioning import PartitionBy
from tablewright.warehouse.relation import Properties, Transform


@dataclass(frozen=True)
class Summary:
    """A summary table in which each ``group_by`` group depends only on its own detail rows.

    ``summarize(detail_df, filter_groups)`` computes the summary rows. Any other table it reads by
    group should be passed through ``filter_groups``, which filters to the groups being computed.
    """

    table: Relation
    detail: Relation
    group_by: Names
    summarize: Callable[[DataFrame, Transform], DataFrame]
    partition_by: PartitionBy = ()

    def rebuild(self, properties: Properties | None = None) -> None:
        summary_df = self.summarize(self.detail.read(), lambda df: df)
        self.table.store(
            summary_df, self.partition_by, properties, order_by=self.group_by
        )

    def refresh(self, groups: DataFrame, properties: Properties | None = None) -> None:
        """Recompute only the given groups. Groups with no remaining detail rows are deleted."""
        if self.table.recover() is None:
            self.rebuild(properties)
            return
        groups = groups.select(columns(self.group_by))

        def filter_groups(df: DataFrame) -> DataFrame:
            return semi_join_batch(df, groups, self.group_by)

        recomputed = self.summarize(
            filter_groups(self.detail.read_near(groups)), filter_groups
        )

        def replace_groups(df: DataFrame) -> DataFrame:
            return not_matching(
                df, groups, self.group_by, nulls_match=True
            ).unionByName(recomputed)

        self.table.rewrite(
            replace_groups, filter_groups, properties, order_by=self.group_by
        )

    def load(
        self,
        batch: DataFrame,
        config: Incremental,
        properties: Properties | None = None,
    ) -> None:
        """Replace detail rows by key, then refresh the groups of the deleted and inserted rows.

        The groups of deleted rows cannot be derived once the detail table has changed, so affected
        groups are first saved to ``<summary>__tw_pending``, where a restarted run can recover them.
        """
        if config.effective_strategy != "delete+insert":
            raise ConfigError(
                "a summary follows a detail table that is loaded by delete+insert"
            )
        pending = self.table.warehouse[f"{self.table.name}__tw_pending"]

        def record_affected_groups(source: DataFrame, target: DataFrame) -> None:
            key = Key(config.key, source)
            group_cols = columns(self.group_by)
            replaced = matching(
                key.attach(target), key.attach(source), key.names, nulls_match=True
            )
            affected = (
                replaced.select(group_cols).union(source.select(group_cols)).distinct()
            )
            load_incremental(pending, affected, Incremental())

        load_incremental(
            self.detail, batch, config, before_change=record_affected_groups
        )
        if pending.describe() is None:
            self.rebuild(properties)
        else:
            self.refresh(pending.read(), properties)
            pending.drop()
