"""Compare each batch job that can be expressed in SQL with its reference query."""

from __future__ import annotations

from importlib import import_module
from importlib.util import find_spec

import pytest

from buzztape.cli import discover_jobs
from buzztape.plans import streams
from tests.compare import assert_matches_sql
from tests.helpers import run_cases_concurrently


def get_job_statements() -> dict[str, str]:
    """Map batch job names to the same-named query in their sibling ``_sql`` module, if any."""
    statements = {}
    for name, job in discover_jobs().items():
        sql_module = f"{job.__module__}_sql"
        if job.__module__ != streams.__name__ and find_spec(sql_module):
            if sql := getattr(import_module(sql_module), name.upper(), None):
                statements[name] = sql
    return statements


def compare_all(spark, data_dir: str) -> dict:
    def compare_job(name: str) -> int:
        return assert_matches_sql(
            discover_jobs()[name](spark, data_dir), data_dir, get_job_statements()[name]
        )

    return run_cases_concurrently(compare_job, get_job_statements())


@pytest.fixture(scope="module")
def matched_sample_rows(spark, sample_dir):
    return compare_all(spark, sample_dir)


@pytest.fixture(scope="module")
def matched_awkward_rows(large_spark, awkward_dir):
    return compare_all(large_spark, awkward_dir)


@pytest.mark.parametrize("job", get_job_statements())
def test_job_matches_sql_on_sample_data(matched_sample_rows, job):
    assert matched_sample_rows[job].result() > 0


@pytest.mark.parametrize("job", get_job_statements())
def test_job_matches_sql_on_edge_cases_using_large_data_code_paths(
    matched_awkward_rows, job
):
    assert matched_awkward_rows[job].result() > 0
