"""Test that each job with a SQL definition matches it on sample, edge-case and empty inputs."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from greffe.plans.catalog import discover_jobs
from greffe.plans.definitions import definition, has_definition
from tests.awkward_data import EdgeCaseGenerator
from tests.support import assert_same_rows, connect_duckdb, sample_dir, write_inputs

JOBS_WITH_DEFINITIONS = {
    name: job for name, job in discover_jobs().items() if has_definition(name)
}


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def data_dir(request, tmp_path_factory):
    if request.param == "sample":
        return sample_dir("sf0.001")
    tables = EdgeCaseGenerator(seed=1).tables() if request.param == "awkward" else {}
    return write_inputs(tmp_path_factory.mktemp(request.param), **tables)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Yield a future per selected job. Jobs run concurrently because each is too small to saturate the cores."""
    job_names = dict.fromkeys(
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(
                lambda job: job(spark, data_dir).toArrow(), JOBS_WITH_DEFINITIONS[name]
            )
            for name in job_names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS_WITH_DEFINITIONS)
def test_job_matches_sql_definition(name, results, data_dir):
    expected = connect_duckdb(data_dir).sql(definition(name)).to_arrow_table()
    assert_same_rows(results[name].result(), expected)
