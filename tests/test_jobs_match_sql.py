"""Tests that every job with reference SQL matches its result and uses scalable query plans."""

import pytest

from tallyhouse.jobs import JOBS
from tests.support import (
    assert_matches_sql,
    assert_scalable_plan,
    only_scalable_writes,
    run_checks_concurrently,
    get_reference_sql,
)

EXACT_JOBS = [job for job in JOBS if get_reference_sql(job)]


@pytest.fixture(scope="module")
def comparison(request, spark, strained_spark, sample_dir, messy_dir, empty_dir):
    inputs = {
        "sample": (spark, sample_dir),
        "messy": (strained_spark, messy_dir),
        "empty": (spark, empty_dir),
    }

    def check(data, job):
        session, source_dir = inputs[data]
        result_df = JOBS[job](session, source_dir)
        assert_matches_sql(result_df, source_dir, get_reference_sql(job))
        assert_scalable_plan(result_df)

    with only_scalable_writes():
        yield from run_checks_concurrently(request, check)


@pytest.mark.parametrize("job", EXACT_JOBS)
@pytest.mark.parametrize("data", ["sample", "messy", "empty"])
def test_job_matches_reference_sql(comparison, data, job):
    comparison(data=data, job=job)


def test_only_approximate_and_ml_jobs_lack_reference_sql():
    for job in JOBS.keys() - EXACT_JOBS:
        assert job.startswith("approx_") or JOBS[job].__module__.startswith(
            "tallyhouse.learning"
        )
