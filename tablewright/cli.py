"""Build or test a project, run a built-in job, profile schemas, or compare tables."""

import argparse
import inspect
import json
import sys
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tablewright.errors import ConfigError, TablewrightError
from tablewright.jobs import find_jobs
from tablewright.operators.diff import count_differences
from tablewright.plans.build import BuildResult, build, check
from tablewright.plans.catalog import catalog_of_schemas
from tablewright.plans.folder import load_project
from tablewright.session import build_session
from tablewright.warehouse import Warehouse
from tablewright.warehouse.partitioning import drop_derived_columns

EXIT_OK, EXIT_FINDINGS, EXIT_MISUSE = 0, 1, 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        return _list_jobs()
    try:
        spark = spark or build_session(arguments.master, dict(arguments.conf))
        return arguments.run(spark, arguments)
    except TablewrightError as error:
        print(f"error: {error}", file=sys.stderr)
        return EXIT_MISUSE


def _build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master; by default the one of spark-submit"
    )
    session_parser.add_argument(
        "--conf", type=_parse_setting, action="append", default=[], metavar="KEY=VALUE"
    )

    warehouse_parser = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    warehouse_parser.add_argument(
        "--schema", help="where the tables are kept; by default a scratch schema"
    )
    warehouse_parser.add_argument(
        "--location", help="the folder for a schema that does not exist yet"
    )

    project_parser = argparse.ArgumentParser(add_help=False, parents=[warehouse_parser])
    project_parser.add_argument("folder", help="the folder that holds project.toml")
    project_parser.add_argument(
        "--select", nargs="+", help="name, +name, name+ or tag:label"
    )
    project_parser.add_argument("--exclude", nargs="+", default=[])
    project_parser.add_argument(
        "--var", type=_parse_variable, action="append", default=[], metavar="NAME=VALUE"
    )

    parser = argparse.ArgumentParser(prog="tablewright", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    command = subparsers.add_parser(
        "build", parents=[project_parser], help="build a project and test it"
    )
    command.add_argument(
        "--full-refresh", action="store_true", help="rebuild incremental models"
    )
    command.add_argument("--no-checks", action="store_true")
    command.add_argument(
        "--run-at", help="the UTC time that snapshots record; by default now"
    )
    command.add_argument(
        "--threads", type=int, default=4, help="models to build side by side"
    )
    command.add_argument(
        "--defer-to", metavar="SCHEMA", help="read unselected models from there"
    )
    command.set_defaults(run=_run_build)

    command = subparsers.add_parser(
        "test", parents=[project_parser], help="test what is already built"
    )
    command.set_defaults(run=_run_tests)

    subparsers.add_parser("jobs", help="list the ready-made jobs and what each is for")

    command = subparsers.add_parser(
        "run", parents=[warehouse_parser], help="run a ready-made job"
    )
    command.add_argument("job")
    command.add_argument(
        "data_dir", help="the folder that holds the raw <table>.parquet"
    )
    command.add_argument(
        "--output", help="a new Parquet folder for the result, else it is shown"
    )
    command.set_defaults(run=_run_job)

    command = subparsers.add_parser(
        "catalog", parents=[session_parser], help="profile schemas' columns"
    )
    command.add_argument("schemas", nargs="+")
    command.set_defaults(run=_run_catalog)

    command = subparsers.add_parser(
        "diff", parents=[session_parser], help="compare the rows of two tables"
    )
    command.add_argument("left")
    command.add_argument("right")
    command.add_argument(
        "--columns", nargs="+", help="by default all, which must then agree"
    )
    command.set_defaults(run=_run_diff)
    return parser


def _parse_setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parse_variable(text: str) -> tuple[str, object]:
    """Parse ``NAME=VALUE``, decoding the value as JSON and falling back to a plain string."""
    name, value = _parse_setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _run_build(spark: SparkSession, arguments: argparse.Namespace) -> int:
    result = build(
        load_project(arguments.folder, dict(arguments.var)),
        _open_warehouse(spark, arguments),
        select=arguments.select,
        exclude=arguments.exclude,
        full_refresh=arguments.full_refresh,
        run_at=arguments.run_at,
        with_checks=not arguments.no_checks,
        threads=arguments.threads,
        defer_to=arguments.defer_to
        and _open_existing_warehouse(spark, arguments.defer_to),
    )
    return _report_result(result)


def _run_tests(spark: SparkSession, arguments: argparse.Namespace) -> int:
    if not arguments.schema:
        raise ConfigError("name the --schema in which the project was built")
    project = load_project(arguments.folder, dict(arguments.var))
    warehouse = _open_existing_warehouse(spark, arguments.schema)
    return _report_result(
        check(project, warehouse, select=arguments.select, exclude=arguments.exclude)
    )


def _list_jobs() -> int:
    _print_aligned(
        (name, inspect.getdoc(job).splitlines()[0]) for name, job in find_jobs().items()
    )
    return EXIT_OK


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int:
    job = find_jobs().get(arguments.job)
    if job is None:
        raise ConfigError(
            f"there is no job {arguments.job!r}; 'tablewright jobs' lists them"
        )
    accepts_warehouse = "warehouse" in inspect.signature(job).parameters
    result = job(
        spark,
        arguments.data_dir,
        *([_open_warehouse(spark, arguments)] if accepts_warehouse else []),
    )
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show()
    return EXIT_OK


def _run_catalog(spark: SparkSession, arguments: argparse.Namespace) -> int:
    warehouses = [
        _open_existing_warehouse(spark, schema) for schema in arguments.schemas
    ]
    _print_report(catalog_of_schemas(warehouses, estimate_distinct=True))
    return EXIT_OK


def _run_diff(spark: SparkSession, arguments: argparse.Namespace) -> int:
    left, right = (
        drop_derived_columns(spark.table(name))
        for name in (arguments.left, arguments.right)
    )
    (counts,) = _print_report(count_differences(left, right, arguments.columns))
    return EXIT_FINDINGS if counts.mismatched_rows else EXIT_OK


def _open_warehouse(spark: SparkSession, arguments: argparse.Namespace) -> Warehouse:
    if not arguments.schema:
        return Warehouse.scratch(spark)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory":
        print(
            "warning: without a metastore, no later run will know these tables",
            file=sys.stderr,
        )
    return Warehouse.open(spark, arguments.schema, arguments.location)


def _open_existing_warehouse(spark: SparkSession, schema: str) -> Warehouse:
    if not spark.catalog.databaseExists(schema):
        raise ConfigError(f"the session's catalog has no schema {schema}")
    return Warehouse(spark, schema)


def _report_result(result: BuildResult) -> int:
    statuses = {step.status for step in _print_report(result.report())}
    print(f"tables are in {result.resolver.warehouse.location()}")
    return EXIT_FINDINGS if statuses & {"failed", "error"} else EXIT_OK


def _print_report(report: DataFrame) -> list[Row]:
    """Collect, print and return the rows of a report (one per model, check or column)."""
    rows = report.collect()
    _print_aligned([report.columns, *rows])
    return rows


def _print_aligned(rows: Iterable[Sequence[object]]) -> None:
    lines = [["" if value is None else str(value) for value in row] for row in rows]
    widths = [max(map(len, cells)) for cells in zip(*lines, strict=True)]
    aligned_lines = (
        "  ".join(map(str.ljust, line, widths)).rstrip() + "\n" for line in lines
    )
    sys.stdout.write("".join(aligned_lines))
