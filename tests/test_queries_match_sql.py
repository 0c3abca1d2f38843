"""Tests that every job with a reference SQL query returns exactly the same rows as that query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from settlebook.cli import discover_jobs
from tests.support import SKEW_CONF, assert_matches_sql, configured, read_job_sql

# Approximations, models, greedy matching and CSV file ingestion are tested separately.
JOBS_WITHOUT_SQL = {
    "adjusted_failure_odds",
    "approx_active_users",
    "approx_delay_percentiles",
    "approx_rfm_scores",
    "failure_risk_model",
    "hourly_load_forecast",
    "ingest_csv_files",
    "match_unreferenced_payments",
    "settlement_delay_model",
    "unusual_transaction_scores",
    "user_behaviour_clusters",
}


@pytest.fixture(scope="module", params=["sample_dir", "awkward_dir", "empty_dir"])
def comparisons(request, spark):
    """Yield futures, keyed by job name, comparing each selected job with its SQL on one dataset.

    Comparisons run concurrently to use all cores. The edge-case dataset runs with all
    skew-handling code paths enabled.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = [test for test in request.session.items if test.module is request.module]
    selected_jobs = dict.fromkeys(test.callspec.params["name"] for test in tests)

    def assert_job_matches_sql(job):
        assert_matches_sql(job(spark, data_dir), data_dir, read_job_sql(job))

    with configured(spark, SKEW_CONF if request.param == "awkward_dir" else {}):
        pool = ThreadPoolExecutor(6)
        yield {
            name: pool.submit(assert_job_matches_sql, discover_jobs()[name])
            for name in selected_jobs
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in discover_jobs() if name not in JOBS_WITHOUT_SQL]
)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
