"""Persisting data quality check results and violating rows to a warehouse."""

import functools
import re
from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tablewright.errors import ConfigError
from tablewright.operators.checks import Check, Reader, run_checks
from tablewright.warehouse import Warehouse

CHECK_RESULTS_TABLE = "check_results"


def violations_table_name(check: Check) -> str:
    """Return the name of a check's violations table: ``offenders_<model>_<column>_<test>``."""
    parts = filter(None, ("offenders", check.model, check.column_name, check.test_name))
    return re.sub(r"[^a-z0-9_]", "_", "_".join(parts).lower())


def store_checks(
    warehouse: Warehouse, checks: Sequence[Check], reader: Reader
) -> DataFrame:
    """Run the checks, overwrite ``check_results`` with the report, and return it."""
    table_counts = Counter(
        violations_table_name(check) for check in checks if check.keep_offenders
    )
    if duplicates := [name for name, count in table_counts.items() if count > 1]:
        raise ConfigError(
            f"several checks would fill {duplicates[0]}; give each a name of its own"
        )

    def store_violations(check: Check, violations_df: DataFrame) -> DataFrame:
        return warehouse[violations_table_name(check)].store(violations_df)

    report = run_checks(checks, functools.cache(reader), store_violations)
    return warehouse[CHECK_RESULTS_TABLE].store(report.hint("rebalance"))
