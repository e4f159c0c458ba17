"""Tests that every batch job with reference SQL returns the same result as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from starloom.catalog import JOBS
from starloom.plain_sql import load_job_queries
from tests.support import assert_matches_sql

# Jobs that need a streaming inbox or a database are checked in the tests that set those up.
BATCH_JOBS = [
    name for name in load_job_queries() if not name.startswith(("stream_", "sync_"))
]

# Fixture names for each scenario's Spark session and input data.
FIXTURES_BY_SCENARIO = {
    "generated": ("spark", "sample"),
    "awkward": ("large_scale_spark", "awkward"),
}


@pytest.fixture(scope="module", params=FIXTURES_BY_SCENARIO)
def comparisons(request):
    """Run the selected jobs' comparisons concurrently, since each leaves most cores idle."""
    spark, folder = map(request.getfixturevalue, FIXTURES_BY_SCENARIO[request.param])
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def compare(name):
        assert_matches_sql(JOBS[name](spark, folder), folder, name)

    with ThreadPoolExecutor(4) as pool:
        job_names = [
            case["name"] for case in cases if case["comparisons"] == request.param
        ]
        yield {name: pool.submit(compare, name) for name in job_names}


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(comparisons, name):
    comparisons[name].result()
