"""Load a project from a directory.

``project.toml``     variables, sources, and the settings and checks for seeds, models and tests
``seeds/*.csv``      one seed per matching file or directory
``models/**/*.sql``  one SQL model per file, materialized as a view by default
``models/**/*.py``   one Python ``model`` function per file, materialized as a table by default
``macros/**/*.sql``  one SQL function definition per file, starting at its parameter list
``tests/**/*.sql``   one query per file, expected to return no rows
"""

import runpy
import tomllib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import fields
from datetime import timedelta
from pathlib import Path
from typing import Any

from tablewright.errors import ConfigError
from tablewright.materializations.incremental import Incremental
from tablewright.materializations.snapshots import Snapshot
from tablewright.operators.checks import (
    AcceptedValues,
    Check,
    Fresh,
    Never,
    NoOverlap,
    NotNull,
    Relationships,
    Thresholds,
    Unique,
)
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
from tablewright.warehouse import Partition, monthly, ranges

Settings = dict[str, Any]

MATERIALIZATIONS = {
    "table": Table,
    "view": View,
    "ephemeral": Ephemeral,
    "incremental": Incremental,
    "snapshot": Snapshot,
}
CHECKS = {
    check.kind: check
    for check in (
        NotNull,
        Unique,
        AcceptedValues,
        Relationships,
        Never,
        Fresh,
        NoOverlap,
        Singular,
    )
}
SECTIONS = ("variables", "sources", "seeds", "models", "tests")


def load_project(
    project_dir: str | Path, variables: Mapping[str, object] | None = None
) -> Project:
    """``variables`` override those of ``project.toml``; paths may use them as ``{name}``."""
    root = Path(project_dir).resolve()
    try:
        settings = tomllib.loads((root / "project.toml").read_text(encoding="utf-8"))
    except (OSError, tomllib.TOMLDecodeError) as error:
        raise ConfigError(f"cannot read project.toml: {error}") from error
    for section in settings.keys() - SECTIONS:
        raise ConfigError(f"project.toml has an unknown section: {section}")
    variables = {**settings.get("variables", {}), **(variables or {})}
    files = {
        "sources": {},
        "seeds": _files(root / "seeds", "*.csv"),
        "models": _files(root / "models", "**/*.sql", "**/*.py"),
        "tests": _files(root / "tests", "**/*.sql"),
    }
    macros = _files(root / "macros", "**/*.sql")
    nodes = [Macro(name, _load_query(path)) for name, path in macros.items()]
    checks = []
    for section, paths in files.items():
        section_settings = settings.get(section, {})
        for name in sorted({*paths, *section_settings}):
            options = dict(section_settings.get(name, {}))
            if not options.pop("enabled", True):
                continue
            with _wrap_config_errors(f"{section}.{name}"):
                checks += [
                    _parse_check(name, **entry) for entry in options.pop("checks", ())
                ]
                if "path" in options:
                    options["path"] = options["path"].format_map(variables)
                if section == "sources":
                    nodes.append(Source(name, **options))
                elif section == "seeds":
                    nodes.append(
                        Seed(name, options.pop("path", None) or paths[name], **options)
                    )
                elif section == "models":
                    nodes.append(
                        _parse_model(name, _load_query(paths[name]), **options)
                    )
                else:
                    nodes.append(Model(name, _load_query(paths[name]), Ephemeral()))
                    checks.append(_parse_check(name, Singular.kind, **options))
    return Project(nodes, checks, variables)


@contextmanager
def _wrap_config_errors(entry: str) -> Iterator[None]:
    try:
        yield
    except KeyError as error:
        raise ConfigError(
            f"{entry}: found no file, variable or kind called {error}"
        ) from error
    except TypeError as error:
        raise ConfigError(f"{entry}: {error}") from error


def _files(directory: Path, *patterns: str) -> dict[str, Path]:
    paths: dict[str, Path] = {}
    for path in sorted(
        path for pattern in patterns for path in directory.glob(pattern)
    ):
        if paths.setdefault(path.stem, path) != path:
            raise ConfigError(f"{paths[path.stem]} and {path} have the same name")
    return paths


def _load_query(path: Path) -> str | Callable:
    if path.suffix == ".py":
        return runpy.run_path(str(path))["model"]
    return path.read_text(encoding="utf-8")


def _parse_model(
    name: str, query: str | Callable, materialized: str | None = None, **options: Any
) -> Model:
    model_options = {
        key: options.pop(key)
        for key in ("incremental_filter", "tags")
        if key in options
    }
    if "partition_by" in options:
        entries = options["partition_by"]
        entries = entries if isinstance(entries, list) else [entries]
        options["partition_by"] = [_parse_partition(entry) for entry in entries]
    if isinstance(options.get("lookback"), dict):
        options["lookback"] = timedelta(**options["lookback"])
    materialization_cls = MATERIALIZATIONS[
        materialized or ("view" if isinstance(query, str) else "table")
    ]
    return Model(name, query, materialization_cls(**options), **model_options)


def _parse_partition(entry: str | Settings) -> str | Partition:
    if isinstance(entry, str):
        return entry
    if "monthly" in entry:
        return monthly(entry["monthly"])
    return ranges(entry["ranges"], entry["width"])


def _parse_check(model: str, kind: str, **options: Any) -> Check:
    threshold_options = {
        f.name: options.pop(f.name) for f in fields(Thresholds) if f.name in options
    }
    if "within" in options:
        options["within"] = timedelta(**options["within"])
    return CHECKS[kind](model, thresholds=Thresholds(**threshold_options), **options)
