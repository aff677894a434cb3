"""Check that each job with a reference SQL query matches that query's result in DuckDB."""

from __future__ import annotations

import importlib
import importlib.util

import pytest

from lakeferry.jobs import JOBS
from tests.support import assert_same_rows, collect_rows, run_sql


def _get_reference_sql(job_name: str) -> str | None:
    module_name = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job_name.upper(), None)


@pytest.mark.parametrize("name", [name for name in JOBS if _get_reference_sql(name)])
def test_job_matches_reference_sql(spark, data_dir, name):
    actual = JOBS[name](spark, data_dir).toArrow()
    expected = run_sql(data_dir, _get_reference_sql(name))

    assert actual.column_names == expected.column_names
    assert expected.num_rows > 0
    assert_same_rows(collect_rows(actual), collect_rows(expected), tolerance=1e-9)
