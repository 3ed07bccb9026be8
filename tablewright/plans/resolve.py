"""Resolve a project's node names and models to DataFrames."""

import re
import threading
import uuid
from collections.abc import Mapping
from contextlib import ExitStack

from pyspark.sql import DataFrame

from tablewright.errors import ConfigError
from tablewright.files import qualify_path
from tablewright.functions.hashing import register_digest
from tablewright.names import quote
from tablewright.plans.project import (
    SPARK,
    THIS,
    Ephemeral,
    Macro,
    Model,
    Node,
    Project,
    Seed,
    Source,
    fill_placeholders,
)
from tablewright.warehouse import Relation, Warehouse


def is_stored(node: Node) -> bool:
    """Return whether building the node writes to the warehouse."""
    if isinstance(node, Model):
        return not isinstance(node.materialized, Ephemeral)
    return isinstance(node, Seed)


class Resolver:
    """Resolves a project's node names against its warehouse, with optional per-node overrides."""

    def __init__(
        self,
        project: Project,
        warehouse: Warehouse,
        warehouse_overrides: Mapping[str, Warehouse] | None = None,
    ):
        self.project = project
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self._elsewhere = warehouse_overrides or {}
        self._files: dict[str, DataFrame] = {}
        self._functions: dict[str, str] = {}
        self._defining = threading.RLock()

    def read(self, name: str) -> DataFrame:
        node = self.project.nodes[name]
        if is_stored(node):
            return self._stored(name).read()
        if isinstance(node, Model):
            return self.evaluate(node)
        if isinstance(node, Macro):
            raise ConfigError(f"{name} is a macro, which only SQL can call")
        if node.path is None:
            return self.spark.table(node.table) if node.table else node.rows
        if name not in self._files:
            self._files[name] = self.spark.read.parquet(node.path)
        return self._files[name]

    def evaluate(self, model: Model, this: DataFrame | None = None) -> DataFrame:
        """Evaluate the model's query. ``this`` is the existing table during an incremental run."""
        this_binding = {} if this is None else {THIS: this}
        if isinstance(model.query, str):
            df = self._sql(model.query, this_binding)
        else:
            context = {**self.project.variables, SPARK: self.spark, THIS: this}
            df = model.query(
                **{
                    n: context[n] if n in context else self.read(n)
                    for n in model.names_used()
                }
            )
            if not isinstance(df, DataFrame):
                raise ConfigError(f"model {model.name} must return a Spark DataFrame")
        if this_binding and model.incremental_filter:
            filtered_sql = (
                f"SELECT * FROM {{{model.name}}} WHERE {model.incremental_filter}"
            )
            df = self._sql(filtered_sql, {**this_binding, model.name: df})
        return df

    def view_text(self, model: Model) -> str:
        """Return the model's SQL with all references expanded, so any later session can run it."""
        return (
            fill_placeholders(model.query, self._lasting_name).strip().removesuffix(";")
        )

    def _stored(self, name: str) -> Relation:
        return self._elsewhere.get(name, self.warehouse)[name]

    def _lasting_name(self, name: str) -> str:
        node = self.project.nodes.get(name)
        if node is not None and is_stored(node):
            return self._stored(name).sql_rows()
        if isinstance(node, Macro):
            return self._function(node)
        if isinstance(node, Source) and node.rows is None:
            return node.table or f"parquet.{quote(qualify_path(self.spark, node.path))}"
        if isinstance(node, Model) and isinstance(node.query, str):
            return f"(\n{self.view_text(node)}\n)"
        raise ConfigError(
            f"a view cannot read {name}, which exists only in this session"
        )

    def _function(self, macro: Macro) -> str:
        """Register the macro as a SQL function on first use and return the function name."""
        with self._defining:
            if macro.name not in self._functions:
                kind, name = "FUNCTION", self.warehouse[macro.name].sql_name
                if macro.returns_table:
                    # Spark cannot call a table function by a schema-qualified name.
                    kind = "TEMPORARY FUNCTION"
                    name = quote(f"{self.warehouse.schema}__{macro.name}")
                definition = fill_placeholders(macro.definition, self._lasting_name)
                self.spark.sql(f"CREATE OR REPLACE {kind} {name}\n{definition}")
                self._functions[macro.name] = name
            return self._functions[macro.name]

    def _sql(self, query: str, bindings: dict[str, DataFrame]) -> DataFrame:
        """Run SQL with its inputs bound as temporary views, which are dropped after analysis."""
        if re.search(r"\bdigest\s*\(", query, re.IGNORECASE):
            register_digest(self.spark)
        with ExitStack() as stack:

            def bind(name: str) -> str:
                if name == THIS and name not in bindings:
                    raise ConfigError(
                        "{this} has no rows yet; use it in the incremental_filter"
                    )
                if isinstance(self.project.nodes.get(name), Macro):
                    return self._lasting_name(name)
                view = f"{name}_{uuid.uuid4().hex}"
                (
                    bindings[name] if name in bindings else self.read(name)
                ).createTempView(view)
                stack.callback(self.spark.catalog.dropTempView, view)
                return view

            return self.spark.sql(
                fill_placeholders(query, bind), self.project.variables
            )
