"""Helpers for comparing Spark results with expected rows and with DuckDB."""

import math
import os
import threading
from collections import Counter
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from pathlib import Path
from typing import TypeVar
from unittest.mock import patch

import duckdb
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tablewright import files
from tablewright.jobs import get_expected_sql

T = TypeVar("T")

INJECTED_FAULT_MESSAGE = "fault made up for the test"

# A job on tiny tables uses about one core, so independent trials run in parallel threads.
MAX_WORKERS = 6


def data_dir(scale: str) -> str:
    base_dir = os.environ.get("TEST_DATA_DIR")
    if not base_dir:
        raise RuntimeError(
            f"set TEST_DATA_DIR to the folder that holds the tables in {scale}/"
        )
    return str(Path(base_dir) / scale)


def as_multiset(rows: DataFrame | list) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicates."""
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def schema_string(df: DataFrame) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes)


def with_failing_column(df: DataFrame, name: str) -> DataFrame:
    """Replace a column with an expression that raises an error when evaluated."""
    return df.withColumn(
        name,
        F.raise_error(F.lit(INJECTED_FAULT_MESSAGE)).cast(df.schema[name].dataType),
    )


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution."""
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    return plan.toString().split("== Initial Plan ==")[0]


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    previous = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous.items():
            spark.conf.unset(name)
            if value is not None:
                spark.conf.set(name, value)


def connect_duckdb(input_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect(config={"memory_limit": "2GB", "temp_directory": ""})
    for table_path in Path(input_dir).glob("*.parquet"):
        pattern = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.read_parquet(str(pattern)).create_view(table_path.stem)
    return connection


def assert_matches_sql(job: Callable, result_df: DataFrame, input_dir: str) -> None:
    """Assert that the result's columns, types and rows match the job's reference SQL in DuckDB."""
    with connect_duckdb(input_dir) as connection:
        connection.sql(f"CREATE TABLE expected AS {get_expected_sql(job)}")
        connection.from_arrow(result_df.toArrow()).create("actual")
        schema_query = "SELECT column_name, column_type FROM (DESCRIBE {})"
        diff_query = (
            "SELECT COLUMNS(*)::VARCHAR FROM (FROM {} EXCEPT ALL FROM {}) LIMIT 5"
        )

        def fetch(query: str, *tables: str) -> list:
            return connection.sql(query.format(*tables)).fetchall()

        assert fetch(schema_query, "actual") == fetch(schema_query, "expected")
        unexpected = fetch(diff_query, "actual", "expected")
        missing = fetch(diff_query, "expected", "actual")
        assert (
            not unexpected and not missing
        ), f"unexpected: {unexpected}\nmissing: {missing}"


class SimulatedCrash(BaseException):
    """A simulated application crash that bypasses ``except Exception`` handlers."""


def crash_at_every_step(
    setup: Callable[[], T],
    operation: Callable[[T], object],
    verify: Callable[[T], object],
) -> set:
    """Simulate a crash before each write in ``operation``, and also run it once without a crash.

    Each trial starts from a fresh ``setup()``. After a crash, all mutating SQL statements, inserts
    and file renames fail, so even ``finally`` blocks cannot clean up. Returns the set of results
    from calling ``verify`` on each trial's final state.
    """
    return _inject_fault_at_every_step(
        setup, operation, lambda state, _: verify(state), for_good=True
    )


def fail_at_every_step(
    setup: Callable[[], T],
    operation: Callable[[T], object],
    verify: Callable[[T, bool], object],
) -> set:
    """Like ``crash_at_every_step``, but inject a transient error that fails only one write.

    ``verify`` also receives a flag indicating whether ``operation`` raised.
    """
    return _inject_fault_at_every_step(setup, operation, verify, for_good=False)


def _inject_fault_at_every_step(
    setup: Callable, operation: Callable, verify: Callable, for_good: bool
) -> set:
    trial = threading.local()

    def with_fault_injection(method: Callable) -> Callable:
        def wrapper(
            instance: object, sql_or_target: object, *args: object, **kwargs: object
        ) -> object:
            if (
                not str(sql_or_target)
                .lstrip()
                .startswith(("SHOW", "DESCRIBE", "SELECT"))
            ):
                trial.changes += 1
                if trial.changes > trial.allowed and for_good:
                    raise SimulatedCrash
                if trial.changes == trial.allowed + 1:
                    raise OSError(INJECTED_FAULT_MESSAGE)
            return method(instance, sql_or_target, *args, **kwargs)

        return wrapper

    def run_trial(allowed_writes: float) -> tuple[int, object]:
        trial.changes, trial.allowed = 0, math.inf
        state, has_raised = setup(), True
        trial.changes, trial.allowed = 0, allowed_writes
        with suppress(SimulatedCrash if for_good else OSError):
            operation(state)
            has_raised = False
        write_count, trial.allowed = trial.changes, math.inf
        return write_count, verify(state, has_raised)

    with (
        patch.object(SparkSession, "sql", with_fault_injection(SparkSession.sql)),
        patch.object(
            DataFrameWriter,
            "insertInto",
            with_fault_injection(DataFrameWriter.insertInto),
        ),
        patch.object(files, "rename", with_fault_injection(files.rename)),
        ThreadPoolExecutor(MAX_WORKERS) as pool,
    ):
        write_count, baseline_result = run_trial(math.inf)
        assert write_count > 1
        return {
            baseline_result,
            *(result for _, result in pool.map(run_trial, range(write_count))),
        }
