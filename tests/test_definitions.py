"""Compare each job with its reference SQL definition on sample, dirty and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from emberlake.catalog import all_jobs
from emberlake.definitions import defined_results
from tests.comparison import ReferenceResults, assert_same_rows


@pytest.fixture(scope="module", params=["sample", "rough", "empty"])
def tables(request) -> ReferenceResults:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def results(request, spark, tables):
    """Yield futures for the selected jobs, keyed by name. Small jobs leave most cores idle, so run them concurrently."""
    selected_jobs = {
        item.callspec.params["job"]
        for item in request.session.items
        if item.module is request.module
    }
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        name: pool.submit(lambda job=job: job(spark, tables.data_dir).toArrow())
        for name, job in all_jobs().items()
        if name in selected_jobs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "job", [name for name in all_jobs() if name in defined_results()]
)
def test_job_matches_reference_sql(job, tables, results):
    assert_same_rows(results[job].result(), tables.result(job))


@pytest.mark.parametrize(
    "job", [name for name in all_jobs() if name not in defined_results()]
)
def test_estimation_job_returns_no_infinite_values(job, results):
    """Smoke test only; dedicated tests validate these jobs against brute-force results or held-out rows."""
    result_pdf = (
        results[job]
        .result()
        .to_pandas()
        .drop(columns=["latitude", "longitude"], errors="ignore")
    )
    assert not result_pdf.select_dtypes("float").abs().eq(float("inf")).any(axis=None)
