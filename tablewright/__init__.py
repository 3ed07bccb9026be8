"""Turn raw tables into tested, analysis-ready ones with stock Apache Spark."""

from tablewright.errors import (
    BuildFailed,
    ConfigError,
    KeyViolation,
    SchemaChangeError,
    StaleChanges,
    TablewrightError,
)
from tablewright.materializations.checks import store_checks
from tablewright.materializations.incremental import (
    Incremental,
    alter_column_type,
    load_incremental,
)
from tablewright.materializations.seeds import load_seed
from tablewright.materializations.snapshots import Snapshot, take_snapshot
from tablewright.materializations.summaries import Summary
from tablewright.operators.checks import (
    AcceptedValues,
    Fresh,
    Never,
    NoOverlap,
    NotNull,
    Relationships,
    Thresholds,
    Unique,
    run_checks,
)
from tablewright.plans import (
    Ephemeral,
    Macro,
    Model,
    Project,
    Seed,
    Singular,
    Source,
    Table,
    View,
    build,
)
from tablewright.plans.folder import load_project
from tablewright.plans.trial import try_changes
from tablewright.session import build_session
from tablewright.sources.csv import read_csv
from tablewright.warehouse import Relation, Warehouse, monthly, ranges

__all__ = [
    "AcceptedValues",
    "BuildFailed",
    "ConfigError",
    "Ephemeral",
    "Fresh",
    "Incremental",
    "KeyViolation",
    "Macro",
    "Model",
    "Never",
    "NoOverlap",
    "NotNull",
    "Project",
    "Relation",
    "Relationships",
    "SchemaChangeError",
    "Seed",
    "Singular",
    "Snapshot",
    "Source",
    "StaleChanges",
    "Summary",
    "Table",
    "TablewrightError",
    "Thresholds",
    "Unique",
    "View",
    "Warehouse",
    "alter_column_type",
    "build",
    "build_session",
    "load_incremental",
    "load_project",
    "load_seed",
    "monthly",
    "ranges",
    "read_csv",
    "run_checks",
    "store_checks",
    "take_snapshot",
    "try_changes",
]
