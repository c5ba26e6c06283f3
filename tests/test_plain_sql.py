"""Check that every job expressible in SQL matches its reference query."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from countersign.jobs import JOBS
from countersign.plain_sql import load_statements
from tests.comparing import assert_matches_sql

STATEMENTS = load_statements()

# These jobs are validated with brute-force results, holdout data or round-trip tests.
JOBS_WITHOUT_SQL = {
    "approx_distinct_keys",
    "approx_replication_lag",
    "flag_unusual_volumes",
    "forecast_daily_volume",
    "plan_balanced_windows",
    "predict_check_failure",
    "sampled_loss_estimate",
    "stack_separate_tables",
}


@pytest.fixture(scope="module")
def comparisons(request, spark) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected comparisons in a thread pool, since query planning dominates small jobs."""

    def compare_job_to_sql(job: str, data_dir: str) -> int:
        return assert_matches_sql(JOBS[job](spark, data_dir), STATEMENTS[job], data_dir)

    items = (
        item
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )
    cases = [
        (item.callspec.params["job"], item.callspec.params["data"]) for item in items
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (job, data): pool.submit(compare_job_to_sql, job, request.getfixturevalue(data))
        for job, data in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_estate", "awkward_estate"])
@pytest.mark.parametrize("job", STATEMENTS)
def test_job_matches_its_sql(comparisons, job, data):
    assert comparisons[job, data].result() > 0


def test_every_job_is_covered():
    assert set(JOBS) == set(STATEMENTS) | JOBS_WITHOUT_SQL
