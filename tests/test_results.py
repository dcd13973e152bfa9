"""Check each job's schema, and compare exact results with reference SQL or the brute-force model."""

from concurrent.futures import ThreadPoolExecutor
from operator import itemgetter

import pytest

from tests.compare import assert_same_rows, declared_columns
from tests.conftest import CLUSTER_LIKE_SETTINGS
from tests.model import results
from tidemark.catalog import JOBS
from tidemark.session import configure_session
from tidemark.statements import load_statement

# These jobs are checked against their error bounds or intended behaviour in their own test modules.
TESTED_ELSEWHERE = {
    "approx_cost_quantiles",
    "approx_vendor_reach",
    "repair_system_classifier",
    "request_plan",
    "resale_value_model",
    "stored_field_profile",
    "vehicle_usage_clusters",
}
UNCHECKED_COLUMNS = {
    "bad_value_quarantine": ["raw_value"],
    "refresh_run_records": [
        "run_id",
        "engine_version",
        "run_started_utc",
        "run_completed_utc",
    ],
}


@pytest.fixture(scope="module")
def states(sample_state, odd_state):
    return {"sample": sample_state, "odd": odd_state}


@pytest.fixture(scope="module")
def running(request, spark, states):
    """Yield futures for the selected jobs, run concurrently because one job leaves most cores idle.

    The edge-case ("odd") dataset uses cluster-like settings so that shuffle joins are also tested.
    """
    sessions = {"sample": spark, "odd": configure_session(spark.newSession())}
    for key, value in CLUSTER_LIKE_SETTINGS.items():
        sessions["odd"].conf.set(key, value)
    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item.callspec.params for item in selected_tests)
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, data): pool.submit(JOBS[name], sessions[data], states[data].folder)
            for name, data in map(itemgetter("name", "data"), cases)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("data", ["sample", "odd"])
def test_job_output_matches_schema_and_reference(running, states, name, data):
    result = running[name, data].result()
    assert result.dtypes == declared_columns(name)
    if name not in TESTED_ELSEWHERE:
        model = getattr(results, name, None)
        expected = (
            model(states[data]) if model else states[data].query(load_statement(name))
        )
        assert (
            assert_same_rows(result, expected, ignore=UNCHECKED_COLUMNS.get(name, ()))
            > 0
        )
