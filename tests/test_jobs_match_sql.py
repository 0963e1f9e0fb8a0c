"""Tests that each job with a reference SQL query matches that query's result in DuckDB."""

import importlib
from importlib.util import find_spec

import pytest

from loginlens.catalog import JOBS
from tests.support.compare import assert_same_rows, run_sql


def get_job_sql(job):
    """Return the job's ``<JOB>_SQL`` constant from its sibling ``_sql`` module, or None."""
    module_name = f"{job.__module__}_sql"
    if find_spec(module_name) is None:
        return None
    return getattr(
        importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
    )


@pytest.mark.parametrize("tables", ["small_sample", "awkward", "empty"])
@pytest.mark.parametrize("job", [job for job in JOBS.values() if get_job_sql(job)])
def test_job_matches_reference_sql(request, job_results, job, tables):
    expected = run_sql(request.getfixturevalue(tables), get_job_sql(job))
    assert (
        expected or tables != "awkward"
    ), "The awkward tables must give every job some rows."
    assert_same_rows(job_results[job, tables].result(), expected)
