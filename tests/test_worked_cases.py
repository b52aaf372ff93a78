"""Tests that job output matches hand-computed results, independently of the reference SQL."""

from __future__ import annotations

import pytest

from bindledger.catalog import JOBS
from tests.support import to_multiset, run_concurrently, write_tables
from tests.worked_cases import CASES


@pytest.fixture(scope="module")
def worked_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("worked")

    def check_job(name):
        tables, expected, columns = CASES[name]
        assert to_multiset(
            JOBS[name](spark, write_tables(root / name, **tables)).select(columns)
        ) == to_multiset(expected)

    yield from run_concurrently(request, check_job)


@pytest.mark.parametrize("name", CASES)
def test_job_returns_expected_rows(request, worked_runs, name):
    worked_runs[request.node.name].result()
