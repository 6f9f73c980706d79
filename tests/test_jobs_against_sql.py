"""Tests that every job with a reference SQL statement matches the DuckDB result for that statement."""

from __future__ import annotations

from concurrent.futures import Future

import pytest

from carequeue.jobs import all_jobs
from carequeue.sql_text import load_statement, statement_files
from tests.comparing import assert_matches_sql, get_data_dir

JOBS_WITH_SQL = sorted(all_jobs().keys() & statement_files().keys())
CASES = ["sample", "awkward", "awkward in cramped session", "empty"]


@pytest.fixture(scope="module", params=CASES)
def comparisons(
    request, pool, spark, cramped, awkward, empty
) -> tuple[str, dict[str, Future]]:
    """Run the selected jobs' comparisons concurrently and return the case name and a future per job."""
    session = cramped if "cramped" in request.param else spark
    source_dir = {"sample": get_data_dir("sf0.01"), "empty": empty}.get(
        request.param, awkward
    )
    selected_jobs = {
        item.callspec.params.get("job")
        for item in request.session.items
        if hasattr(item, "callspec")
    }

    def compare_with_sql(job: str) -> int:
        return assert_matches_sql(
            all_jobs()[job](session, source_dir), load_statement(job), source_dir
        )

    return request.param, {
        job: pool.submit(compare_with_sql, job)
        for job in JOBS_WITH_SQL
        if job in selected_jobs
    }


@pytest.mark.parametrize("job", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, job):
    case, futures = comparisons
    row_count = futures[job].result()
    assert row_count > 0 or case == "empty"
