"""Test that every job with a reference SQL query matches the DuckDB result."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from swipewatch.cli import JOBS
from tests.helpers import (
    assert_matches_sql,
    load_sql_statements,
    force_large_table_code_paths,
)

JOBS_WITH_SQL = [name for name in JOBS if name in load_sql_statements()]


@pytest.fixture(scope="module", params=["data_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Return a comparison future per selected job on one dataset. The jobs are small, so they run concurrently."""
    input_dir = request.getfixturevalue(request.param)
    selected_jobs = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def compare(name):
        assert_matches_sql(JOBS[name](spark, input_dir), name, input_dir)

    with pytest.MonkeyPatch.context() as patch, ThreadPoolExecutor(
        max_workers=6
    ) as pool:
        if request.param == "awkward_dir":
            force_large_table_code_paths(patch)
        return {
            name: pool.submit(compare, name)
            for name in JOBS_WITH_SQL
            if name in selected_jobs
        }


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
