"""Compare every built-in job that has a SQL equivalent against DuckDB, on sample and edge-case data."""

from __future__ import annotations

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from scholarflow.cli import discover_jobs
from tests.comparing import assert_matches_sql

JOBS = discover_jobs()
SQL_BY_JOB = {
    name: getattr(sys.modules[job.__module__], f"{name.upper()}_SQL", None)
    for name, job in JOBS.items()
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, odd_dir):
    """Submit the selected comparisons to a thread pool. Running small jobs serially would leave most cores idle."""
    data_dirs = {"sample": sample_dir, "odd": odd_dir}

    def run_comparison(name, data):
        assert_matches_sql(
            JOBS[name](spark, data_dirs[data]), SQL_BY_JOB[name], data_dirs[data]
        )

    selected_tests = [
        item for item in request.session.items if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        item.name: pool.submit(run_comparison, **item.callspec.params)
        for item in selected_tests
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample", "odd"])
@pytest.mark.parametrize("name", [name for name, query in SQL_BY_JOB.items() if query])
def test_job_matches_reference_sql(comparisons, request, name, data):
    comparisons[request.node.name].result()


def test_only_approximate_and_model_jobs_lack_reference_sql():
    jobs_without_sql = {name for name, query in SQL_BY_JOB.items() if not query}
    model_jobs = {
        name for name, job in JOBS.items() if job.__module__.endswith("models")
    }
    assert jobs_without_sql - model_jobs == {
        "approx_distinct_authors",
        "approx_citation_quantiles",
    }
