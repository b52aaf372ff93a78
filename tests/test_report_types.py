"""Test that arbitrary client-supplied report types are lowercased for storage and billing."""

from __future__ import annotations

from datetime import timedelta
from pathlib import Path

import pytest

from bindledger.catalog import JOBS
from bindledger.sources.tables import read_table
from tests.support import (
    NOON,
    to_multiset,
    batch,
    image,
    log_row,
    record,
    run_concurrently,
    save,
    write_tables,
)

# Synthetic values chosen to be unsafe in partition paths.
EDGE_CASE_REPORT_TYPES = [
    "MVR",
    "",
    "M\0VR",
    "M/V:R=%20",
    "../..",
    "007",
    "_x",
    "[a]*",
    "/" * 60,
    "X" * 500,
    "Other",
]
LOG_WRITERS = [
    "land_order_log",
    "requests_to_bills",
    "stream_fan_out",
    "stream_requests_to_counters",
]
LOG_READERS = [
    "billing_backfill",
    "compact_order_log",
    "expense_report",
    "incremental_quote_merge",
    "stream_cycle_close",
]


@pytest.fixture(scope="module")
def typed_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("types")
    expected_types = to_multiset((name.lower(),) for name in EDGE_CASE_REPORT_TYPES)
    data_dir = write_tables(
        root / "in",
        change_feed=[
            batch(
                1,
                *(
                    record("INSERT", image(ReportType=name))
                    for name in EDGE_CASE_REPORT_TYPES
                ),
            )
        ],
        api_requests=[
            save(f"r{n}", NOON + timedelta(seconds=n), reportType=name)
            for n, name in enumerate(EDGE_CASE_REPORT_TYPES)
        ],
        order_log=[
            log_row("1", log_type=name.lower(), ingestion_yyyymmdd=day)
            for name in EDGE_CASE_REPORT_TYPES
            for day in (20230110, 20230401)
        ],
    )

    def check_job(name):
        out = str(root / name)
        result_df = JOBS[name](spark, data_dir, output_dir=out)
        if "log_type" in result_df.columns:
            assert (
                to_multiset(result_df.select("log_type").distinct()) == expected_types
            )
        if name in LOG_WRITERS:
            # The streaming request pipeline rejects and audits saves with an empty report type.
            rejected_types = to_multiset(
                [("",)] if name == "stream_requests_to_counters" else []
            )
            assert (
                to_multiset(read_table(spark, out, "order_log").select("log_type"))
                == expected_types - rejected_types
            )
        assert {partition.name for partition in Path(out).rglob("log_type=*")} == {
            "log_type=mvr",
            "log_type=other",
        }

    yield from run_concurrently(request, check_job)


@pytest.mark.parametrize("name", LOG_WRITERS + LOG_READERS)
def test_preserves_report_types_with_bounded_partition_count(request, typed_runs, name):
    typed_runs[request.node.name].result()
