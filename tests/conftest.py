"""Shared fixtures for the Spark session and input data directories."""

import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from loginlens.operators.sequences import MIN_SLICE_ROWS_SETTING
from loginlens.runtime import build_session
from tests.support import awkward_tables
from tests.support.compare import collect_rows
from tests.support.rows import write_tables

SHORT_SLICE_ROWS = "5"


def get_sample_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.ui.retainedExecutions": "10",
        # The test data spans a DST transition in this zone, exposing any use of the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def small_sample():
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_sample():
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables.build())


@pytest.fixture(scope="session")
def empty(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def short_slices(spark):
    """Lower the minimum slice size so that small inputs exercise the hot-key code path."""
    spark.conf.set(MIN_SLICE_ROWS_SETTING, SHORT_SLICE_ROWS)
    yield
    spark.conf.unset(MIN_SLICE_ROWS_SETTING)


@pytest.fixture(params=["whole", "sliced"])
def either_way(request):
    """Run a test both with and without sequence slicing."""
    if request.param == "sliced":
        request.getfixturevalue("short_slices")


@pytest.fixture(scope="module")
def job_results(request, spark):
    """Yield futures of the rows that each test's ``job`` returns for its ``tables``.

    Small jobs are dominated by single-threaded query planning, so they run concurrently. The
    edge-case tables (``awkward``) are processed with sequence slicing.
    """
    sliced_session = spark.newSession()
    sliced_session.conf.set(MIN_SLICE_ROWS_SETTING, SHORT_SLICE_ROWS)

    def run_job(job, dataset, data_dir):
        return collect_rows(
            job(sliced_session if dataset == "awkward" else spark, data_dir)
        )

    cases = [
        (test.callspec.params["job"], test.callspec.params["tables"])
        for test in request.session.items
        if test.module is request.module and "job_results" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        (job, dataset): pool.submit(
            run_job, job, dataset, request.getfixturevalue(dataset)
        )
        for job, dataset in cases
    }
    pool.shutdown(cancel_futures=True)
