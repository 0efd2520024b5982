"""Verify that every job with a SQL check produces the same result as DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.catalog import discover_jobs
from holdfast.sql_checks import get_check_sql
from tests.support.compare import assert_matches_sql

JOBS = {name: job for name, job in discover_jobs().items() if get_check_sql(job)}


@pytest.fixture(scope="module", params=["small_bank", "awkward_bank", "empty_bank"])
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    selected_tests = {test.name for test in request.session.items}

    def compare(name: str) -> None:
        assert_matches_sql(JOBS[name](spark, input_dir), JOBS[name], input_dir)

    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(compare, name)
            for name in JOBS
            if f"test_job_agrees_with_sql[{request.param}-{name}]" in selected_tests
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_agrees_with_sql(comparisons, name):
    comparisons[name].result()
