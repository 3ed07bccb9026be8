"""Build a project's selected seeds and models in dependency order, then run their checks."""

import logging
import time
from collections.abc import Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass
from datetime import UTC, datetime
from graphlib import TopologicalSorter
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.errors import BuildFailed, ConfigError
from tablewright.materializations.checks import store_checks
from tablewright.materializations.incremental import Incremental, load_incremental
from tablewright.materializations.seeds import load_seed
from tablewright.materializations.snapshots import Snapshot, take_snapshot
from tablewright.operators.rows import create_single_row, union_by_name
from tablewright.plans.project import Model, Project, Seed, Table, View
from tablewright.plans.resolve import Resolver, is_stored
from tablewright.session import share_local_files
from tablewright.sources.csv import read_csv
from tablewright.warehouse import Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BuildOutcome:
    """A node's build status: ``built``, ``failed``, or ``skipped`` (a dependency was not built)."""

    status: str
    seconds: float = 0.0
    error: Exception | None = None


@dataclass(frozen=True)
class BuildResult:
    """The outcome of each materialized node, and the stored check results if any checks ran."""

    outcomes: Mapping[str, BuildOutcome]
    check_results: DataFrame | None
    resolver: Resolver

    def read(self, name: str) -> DataFrame:
        return self.resolver.read(name)

    def report(self) -> DataFrame:
        """Return one row per materialized node and per check: step, kind, status and row_count.

        For a check, ``status`` is its verdict and ``row_count`` is its failure count.
        """
        steps = [
            self._step(name, outcome.status) for name, outcome in self.outcomes.items()
        ]
        if self.check_results is not None:
            steps.append(
                self.check_results.selectExpr(
                    "concat_ws('.', model_name, column_name, test_name) AS step",
                    "'check' AS kind",
                    "verdict AS status",
                    "failures AS row_count",
                )
            )
        if not steps:
            raise ConfigError("nothing was selected that is stored or tested")
        return union_by_name(steps)

    def raise_on_failure(self) -> "BuildResult":
        """Raise if any node failed. Failed checks are data quality results and do not raise."""
        errors = {
            name: outcome.error
            for name, outcome in self.outcomes.items()
            if outcome.error
        }
        if errors:
            first_error = next(iter(errors.values()))
            raise BuildFailed(f"could not build {', '.join(errors)}") from first_error
        return self

    def _step(self, name: str, status: str) -> DataFrame:
        node = self.resolver.project.nodes[name]
        kind = type(
            node.materialized if isinstance(node, Model) else node
        ).__name__.lower()
        count_subquery = (
            self.read(name).agg(F.count("*")).scalar() if status == "built" else None
        )
        row_count = F.lit(count_subquery).cast("bigint")
        return create_single_row(
            self.resolver.spark,
            step=name,
            kind=kind,
            status=status,
            row_count=row_count,
        )


def build(
    project: Project,
    warehouse: Warehouse,
    *,
    select: Iterable[str] | None = None,
    exclude: Iterable[str] = (),
    full_refresh: bool = False,
    run_at: datetime | str | None = None,
    with_checks: bool = True,
    threads: int = 4,
    defer_to: Warehouse | None = None,
) -> BuildResult:
    """Build the selected nodes (all by default), reading the rest from their existing relations.

    Independent nodes are submitted to Spark concurrently. A failed node keeps its previous
    relation, and only its downstream nodes are skipped. All snapshots in a run share ``run_at``,
    and a full refresh never discards their history. With ``defer_to``, unselected nodes are read
    from that warehouse, which is treated as read-only.
    """
    selected = _select_nodes(project, select, exclude)
    warehouse_overrides = dict.fromkeys(
        project.nodes.keys() - selected, defer_to or warehouse
    )
    resolver, run_at = Resolver(
        project, warehouse, warehouse_overrides
    ), run_at or datetime.now(UTC)
    futures: dict[str, Future[BuildOutcome]] = {}

    def build_node(name: str) -> BuildOutcome:
        if any(
            futures[upstream].result().status != "built"
            for upstream in project.inputs[name]
        ):
            return BuildOutcome("skipped")
        node = project.nodes[name]
        start_time = time.monotonic()
        try:
            if name in selected and is_stored(node):
                _materialize(node, resolver, full_refresh, run_at)
        except Exception as error:
            log.error("%s failed: %s", name, error)
            return BuildOutcome("failed", time.monotonic() - start_time, error)
        return BuildOutcome("built", time.monotonic() - start_time)

    with ThreadPoolExecutor(threads) as pool:
        for name in TopologicalSorter(project.inputs).static_order():
            futures[name] = pool.submit(
                inheritable_thread_target(warehouse.spark)(build_node), name
            )
    outcomes = {name: future.result() for name, future in futures.items()}

    unbuilt = {name for name, outcome in outcomes.items() if outcome.status != "built"}
    stored_outcomes = {
        n: o
        for n, o in outcomes.items()
        if n in selected and is_stored(project.nodes[n])
    }
    check_results = _run_checks(resolver, selected, unbuilt) if with_checks else None
    return BuildResult(stored_outcomes, check_results, resolver)


def check(
    project: Project,
    warehouse: Warehouse,
    *,
    select: Iterable[str] | None = None,
    exclude: Iterable[str] = (),
) -> BuildResult:
    """Run the selected nodes' checks against existing relations, without rebuilding them."""
    resolver = Resolver(project, warehouse)
    selected = _select_nodes(project, select, exclude)
    return BuildResult({}, _run_checks(resolver, selected, unbuilt=set()), resolver)


def _select_nodes(
    project: Project, select: Iterable[str] | None, exclude: Iterable[str]
) -> set[str]:
    included = set(project.nodes) if select is None else project.select(select)
    return included - project.select(exclude)


def _run_checks(
    resolver: Resolver, selected: set[str], unbuilt: set[str]
) -> DataFrame | None:
    checks = [
        data_check
        for data_check in resolver.project.checks
        if data_check.model in selected and unbuilt.isdisjoint(data_check.inputs)
    ]
    return store_checks(resolver.warehouse, checks, resolver.read) if checks else None


def _materialize(
    node: Seed | Model, resolver: Resolver, full_refresh: bool, run_at: datetime | str
) -> None:
    warehouse = resolver.warehouse
    target = warehouse[node.name]
    if isinstance(node, Seed):
        spark = warehouse.spark
        path = (
            share_local_files(spark, node.path)
            if isinstance(node.path, Path)
            else node.path
        )
        csv = read_csv(spark, path, delimiter=node.delimiter, multiline=node.multiline)
        rejects = warehouse[f"{node.name}_rejects"] if node.keep_rejects else None
        load_seed(target, csv, node.column_types, rejects=rejects)
        return
    match node.materialized:
        case View():
            target.store_view(resolver.view_text(node), resolver.project.variables)
        case Table(partition_by):
            target.store(resolver.evaluate(node), partition_by)
        case Snapshot() as config:
            take_snapshot(target, resolver.evaluate(node), config, run_at)
        case Incremental() as config:
            existing = target.recover()
            is_incremental = (
                existing is not None and existing.kind == "table" and not full_refresh
            )
            df = resolver.evaluate(node, target.read() if is_incremental else None)
            load_incremental(target, df, config, full_refresh=full_refresh)
