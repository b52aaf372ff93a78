"""Test that jobs match their reference SQL, where defined, and that all jobs handle empty tables."""

from __future__ import annotations

import pytest

from bindledger.catalog import JOBS
from tests.support import SQL, assert_matches_sql, run_concurrently, write_tables


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_dir, sample_data):
    data_dirs = {"odd": odd_dir, "sample": str(sample_data / "sf0.001")}

    def check_matches_sql(tables, name):
        row_count = assert_matches_sql(
            JOBS[name](spark, data_dirs[tables]), data_dirs[tables], SQL[name]
        )
        assert row_count or tables == "sample"

    yield from run_concurrently(request, check_matches_sql)


@pytest.fixture(scope="module")
def empty_runs(request, spark, tmp_path_factory):
    data_dir = write_tables(tmp_path_factory.mktemp("empty"))

    def check_row_count(name):
        expected_row_counts = {
            "expense_rollup": 1,
            "approx_distinct_drivers": 1,
            "counter_point_read": 12,
        }
        assert len(JOBS[name](spark, data_dir).collect()) == expected_row_counts.get(
            name, 0
        )

    yield from run_concurrently(request, check_row_count)


def test_every_reference_query_has_a_job():
    assert SQL.keys() <= JOBS.keys()


@pytest.mark.parametrize("name", SQL)
@pytest.mark.parametrize("tables", ["odd", "sample"])
def test_job_matches_reference_sql(request, comparisons, tables, name):
    comparisons[request.node.name].result()


@pytest.mark.parametrize("name", JOBS)
def test_job_handles_empty_input(request, empty_runs, name):
    empty_runs[request.node.name].result()
