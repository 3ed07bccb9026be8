"""Check that every job with a reference SQL file returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

import tablewright.jobs
from tablewright.jobs import get_expected_sql, find_jobs
from tablewright.jobs.history import snapshots
from tablewright.jobs.models import python
from tablewright.sizes import LARGE_TABLE_SETTING
from tests.odd_tables import write_edge_case_tables
from tests.support import MAX_WORKERS, assert_matches_sql, data_dir

JOBS = [job for job in find_jobs().values() if get_expected_sql(job)]
# These jobs emit a row for each day in the date range, so extreme dates would yield too many rows.
DAILY = (snapshots.daily_order_backlog, python.store_order_forecasts)
CASES = {
    **{f"{job.__name__} on the shop tables": (job, "shop") for job in JOBS},
    **{
        f"{job.__name__} on odd rows": (job, "recent" if job in DAILY else "odd")
        for job in JOBS
    },
    **{f"{job.__name__} on empty tables": (job, "empty") for job in JOBS},
}


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, tmp_path_factory):
    """Submit all selected cases to a thread pool; each test waits on its own future."""
    large_table_session = spark.newSession()
    large_table_session.conf.set(LARGE_TABLE_SETTING, "0")
    recent_dir = write_edge_case_tables(
        tmp_path_factory.mktemp("recent_tables"), extreme=False
    )
    datasets = {
        "shop": (spark, data_dir("sf0.001")),
        "odd": (large_table_session, odd_dir),
        "recent": (large_table_session, recent_dir),
        "empty": (
            spark,
            write_edge_case_tables(tmp_path_factory.mktemp("empty_tables"), rows=0),
        ),
    }

    def run_comparison(job, dataset_name):
        session, input_dir = datasets[dataset_name]
        assert_matches_sql(job, job(session, input_dir), input_dir)

    selected = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    cases = [item.callspec.params["case"] for item in selected]
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        yield {case: pool.submit(run_comparison, *CASES[case]) for case in cases}
        pool.shutdown(cancel_futures=True)


def test_every_sql_file_has_matching_job():
    sql_files = Path(tablewright.jobs.__file__).parent.glob("*/*.sql")
    assert sorted(path.stem for path in sql_files) == sorted(
        job.__name__ for job in JOBS
    )


@pytest.mark.parametrize("case", CASES)
def test_job_output_matches_reference_sql(comparisons, case):
    comparisons[case].result()
