"""Built-in jobs for a retail data warehouse, run against a directory of raw Parquet tables.

Each job takes a SparkSession and the data directory and returns a DataFrame. Jobs that write tables
also accept a ``warehouse``, which defaults to a new scratch schema. Rerunning a job with the same
warehouse resumes from its persisted state.

If a job can be expressed in plain SQL, ``<job>.sql`` next to its module has the DuckDB equivalent.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from pathlib import Path


def find_jobs() -> dict[str, Callable]:
    """Discover all jobs in this package, keyed by function name."""
    module_infos = pkgutil.walk_packages(__path__, f"{__name__}.")
    return {
        name: function
        for module in (importlib.import_module(info.name) for info in module_infos)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def get_expected_sql(job: Callable) -> str | None:
    """Return the DuckDB query for the job's expected output, or None if it has none."""
    path = Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
    return path.read_text(encoding="utf-8") if path.exists() else None
