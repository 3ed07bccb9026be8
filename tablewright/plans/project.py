"""Project node types, materializations and the dependency graph."""

import graphlib
import inspect
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from pathlib import Path

from pyspark.sql import DataFrame

from tablewright.errors import ConfigError
from tablewright.materializations.incremental import Incremental
from tablewright.materializations.snapshots import Snapshot
from tablewright.operators.checks import Check, Reader
from tablewright.sources.text_types import TextType
from tablewright.warehouse.partitioning import PartitionBy

THIS = "this"
SPARK = "spark"

# Matches {name} placeholders, skipping braces in string literals, quoted identifiers and comments.
_PLACEHOLDER_PATTERN = re.compile(
    r"""\b[rR]'[^']*'|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`|--[^\n]*|/\*.*?\*/"""
    r"|\{(?P<name>\w+)\}",
    re.DOTALL,
)


@dataclass(frozen=True)
class Table:
    """Materialize the model as a table that is fully rebuilt on every run."""

    partition_by: PartitionBy = ()


@dataclass(frozen=True)
class View:
    """Materialize the model as a view, storing only its SQL."""


@dataclass(frozen=True)
class Ephemeral:
    """Inline the model into downstream queries instead of materializing it."""


@dataclass(frozen=True, eq=False)
class Source:
    """A read-only input: Parquet files, a catalog table or a DataFrame."""

    name: str
    path: str | None = None
    table: str | None = None
    rows: DataFrame | None = None

    def __post_init__(self) -> None:
        if sum(value is not None for value in (self.path, self.table, self.rows)) != 1:
            raise ConfigError(
                f"source {self.name} needs exactly one of path, table and rows"
            )


@dataclass(frozen=True, eq=False)
class Seed:
    """A CSV file with a header, or a directory of them, loaded as a typed table.

    A ``Path`` is local to the submitting machine; a string path must be readable by the executors.
    With ``keep_rejects``, bad records go to ``<name>_rejects`` and do not fail the load.
    """

    name: str
    path: str | Path
    column_types: Mapping[str, str | TextType] = field(default_factory=dict)
    delimiter: str = ","
    multiline: bool = True
    keep_rejects: bool = False


@dataclass(frozen=True, eq=False)
class Model:
    """A named query and its materialization.

    SQL models reference inputs as ``{name}`` and project variables as ``:name``. Python models
    declare both as function parameters, may also accept ``spark``, and return a DataFrame.

    In an incremental model, ``this`` is the existing target table. On a first run or full refresh,
    Python models receive ``None`` for it and the SQL predicate ``incremental_filter`` is skipped.
    """

    name: str
    query: str | Callable[..., DataFrame]
    materialized: Table | View | Ephemeral | Incremental | Snapshot = Table()
    incremental_filter: str | None = None
    tags: Sequence[str] = ()

    def __post_init__(self) -> None:
        if isinstance(self.materialized, View) and not isinstance(self.query, str):
            raise ConfigError(
                f"model {self.name} is Python code, which a view cannot hold"
            )
        if self.incremental_filter and not isinstance(self.materialized, Incremental):
            raise ConfigError(
                f"model {self.name} has an incremental_filter but is not incremental"
            )

    def names_used(self) -> list[str]:
        if isinstance(self.query, str):
            return placeholders(self.query)
        return list(inspect.signature(self.query).parameters)


@dataclass(frozen=True)
class Macro:
    """A SQL function that SQL models call as ``{name}(arguments)``.

    ``definition`` is what follows the name in Spark's ``CREATE FUNCTION``, such as
    ``(cents BIGINT) RETURNS DOUBLE RETURN cents / 100``. It can reference inputs like a model.
    Table-valued functions are session-scoped, so views cannot call them.
    """

    name: str
    definition: str

    @property
    def returns_table(self) -> bool:
        return (
            re.search(r"\bRETURNS\s+TABLE\b", self.definition, re.IGNORECASE)
            is not None
        )


@dataclass(frozen=True)
class Singular(Check):
    """A custom test in which every row returned by its model (usually ephemeral) is a failure."""

    kind = "singular"

    def offenders(self, read: Reader) -> DataFrame:
        return self.tested_rows(read)


Node = Source | Seed | Model | Macro


def placeholders(sql: str) -> list[str]:
    """Return the lowercased names of the ``{name}`` placeholders in ``sql``."""
    return [
        match["name"].lower()
        for match in _PLACEHOLDER_PATTERN.finditer(sql)
        if match["name"]
    ]


def fill_placeholders(sql: str, get_replacement: Callable[[str], str]) -> str:
    return _PLACEHOLDER_PATTERN.sub(
        lambda match: (
            get_replacement(match["name"].lower()) if match["name"] else match[0]
        ),
        sql,
    )


class Project:
    """A DAG of nodes and their checks. Rejects unknown references and cycles before any build."""

    def __init__(
        self,
        nodes: Iterable[Node],
        checks: Iterable[Check] = (),
        variables: Mapping[str, object] | None = None,
    ):
        self.checks = tuple(checks)
        self.variables = dict(variables or {})
        self.nodes: dict[str, Node] = {}
        for node in nodes:
            if not re.fullmatch(r"[a-z_][a-z0-9_]*", node.name):
                raise ConfigError(
                    f"{node.name!r}: use lower-case letters, digits and underscores"
                )
            if node.name in (*self.nodes, *self.variables, THIS, SPARK):
                raise ConfigError(f"the name {node.name} is already taken")
            self.nodes[node.name] = node
        self.inputs = {name: self._inputs_of(node) for name, node in self.nodes.items()}
        references = [
            *self.inputs.items(),
            *((f"a {c.kind} check", c.inputs) for c in self.checks),
        ]
        for consumer, input_names in references:
            for name in set(input_names) - self.nodes.keys():
                raise ConfigError(
                    f"{consumer} reads {name}, which the project does not declare"
                )
        try:
            graphlib.TopologicalSorter(self.inputs).prepare()
        except graphlib.CycleError as error:
            raise ConfigError(
                f"models read each other: {' > '.join(error.args[1])}"
            ) from error

    def select(self, selectors: Iterable[str]) -> set[str]:
        """Return the names of the nodes matching ``name`` or ``tag:label`` selectors.

        A trailing ``+`` includes all downstream nodes; a leading ``+`` includes all upstream nodes.
        """
        dependents = {
            name: {child for child in self.nodes if name in self.inputs[child]}
            for name in self.nodes
        }
        selected = set()
        for selector in selectors:
            matched = self._named(selector.strip("+"))
            selected |= matched
            if selector.startswith("+"):
                selected |= _find_reachable(matched, self.inputs)
            if selector.endswith("+"):
                selected |= _find_reachable(matched, dependents)
        return selected

    def _named(self, selector: str) -> set[str]:
        matched = {
            name
            for name, node in self.nodes.items()
            if selector in (name, *(f"tag:{tag}" for tag in getattr(node, "tags", ())))
        }
        if not matched:
            raise ConfigError(f"nothing in the project matches {selector!r}")
        return matched

    def _inputs_of(self, node: Node) -> set[str]:
        if isinstance(node, Macro):
            return set(placeholders(node.definition))
        if not isinstance(node, Model):
            return set()
        referenced = {*node.names_used(), *placeholders(node.incremental_filter or "")}
        injected = (
            {THIS} if isinstance(node.query, str) else {THIS, SPARK, *self.variables}
        )
        return referenced - injected


def _find_reachable(start_nodes: set[str], graph: Mapping[str, set[str]]) -> set[str]:
    visited, frontier = set(start_nodes), set(start_nodes)
    while frontier:
        frontier = {neighbor for name in frontier for neighbor in graph[name]} - visited
        visited |= frontier
    return visited
