"""Define projects of sources, seeds, models and checks, and build them in dependency order."""

from tablewright.plans.build import BuildResult, build
from tablewright.plans.project import (
    Ephemeral,
    Macro,
    Model,
    Project,
    Seed,
    Singular,
    Source,
    Table,
    View,
)

__all__ = [
    "BuildResult",
    "Ephemeral",
    "Macro",
    "Model",
    "Project",
    "Seed",
    "Singular",
    "Source",
    "Table",
    "View",
    "build",
]
