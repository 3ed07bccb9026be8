"""Run a user-defined project from a folder."""

from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans import build
from tablewright.plans.folder import load_project
from tablewright.warehouse import Warehouse

LOYALTY_PROJECT = Path(__file__).with_name("loyalty")


def project_folder_report(
    spark: SparkSession,
    data_dir: str,
    warehouse: Warehouse | None = None,
    folder: str | Path = LOYALTY_PROJECT,
    select: Iterable[str] | None = None,
) -> DataFrame:
    """Build a folder's seeds, models and snapshots, run its tests and report on every step.

    ``select=["members+"]`` builds only that model and its downstream dependents.
    """
    project = load_project(folder, {"data_dir": data_dir})
    build_result = build(project, warehouse or Warehouse.scratch(spark), select=select)
    return build_result.raise_on_failure().report()
