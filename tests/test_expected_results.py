"""Compare each job's output with its reference SQL on the provided, dirty and empty datasets."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, collect_dicts, expected
from thermogate.cli import find_jobs
from thermogate.expected import expected_sql

JOBS = find_jobs()
# Map each dataset to its Spark session and data directory fixture names.
SETUPS = {
    "given": ("spark", "data_dir"),
    "rough": ("spark_at_scale", "rough_dir"),
    "empty": ("spark", "empty_dir"),
}
CASES = [
    (setup, name)
    for setup in SETUPS
    for name in JOBS
    if expected_sql(name) or setup != "given"
]


@pytest.fixture(scope="module")
def results(request):
    """Run the selected cases concurrently, since jobs on small tables mostly wait for their own stages."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.originalname == "test_job_result"
    ]

    def run_job(name, session, input_dir):
        job_kwargs = (
            {"store_id": "test"}
            if "store_id" in inspect.signature(JOBS[name]).parameters
            else {}
        )
        return collect_dicts(JOBS[name](session, input_dir, **job_kwargs))

    pool = ThreadPoolExecutor(6)
    yield {
        (case["setup"], case["name"]): pool.submit(
            run_job, case["name"], *map(request.getfixturevalue, SETUPS[case["setup"]])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("setup", "name"), CASES)
def test_job_result(request, results, setup, name):
    """Jobs without reference SQL have their own tests and are only smoke-tested here on dirty and empty inputs."""
    actual_rows = results[setup, name].result()
    if expected_sql(name):
        expected_rows = expected(request.getfixturevalue(SETUPS[setup][1]), name)
        assert expected_rows or setup == "empty"
        assert [list(row) for row in actual_rows[:1]] == [
            list(row) for row in expected_rows[:1]
        ]
        assert to_multiset(row.values() for row in actual_rows) == to_multiset(
            row.values() for row in expected_rows
        )
