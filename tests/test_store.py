"""Tests for writes after a killed job, concurrent writes and appends to tables with a long history."""

from __future__ import annotations

import re

import pytest

from bindledger.session import run_concurrently
from bindledger.sources.store import StepLog, TableStore
from bindledger.sources.trail import DailyTable
from tests.support import to_multiset, get_executed_plan

VISITS = DailyTable("visits", ["id"], "at")


def visits(spark, start, end):
    """Return visits with IDs in [start, end), spaced six hours apart with ID 0 at 2023-01-01."""
    return spark.range(start, end).selectExpr(
        "id", "TIMESTAMP_NTZ '2023-01-01' + id * INTERVAL 6 HOURS AS at"
    )


def test_append_ignores_committed_task_output_of_killed_job(spark, out):
    df, store = spark.range(5), TableStore(spark, out)
    df.write.parquet(f"{out}/ids/_temporary/0/task_202401010000_0001_m_000000")
    store.append("ids", df)
    assert to_multiset(store.read("ids", df.schema)) == to_multiset(df)


def test_concurrent_appends_write_all_rows(spark, out):
    store = TableStore(spark, out)
    run_concurrently(
        spark,
        *(lambda n=n: store.append("ids", spark.range(n, 400, 4)) for n in range(4)),
    )
    assert to_multiset(store.read("ids", "id bigint")) == to_multiset(spark.range(400))


def test_incremental_append_reads_only_matching_day_partitions(spark, out):
    store = TableStore(spark, out)
    VISITS.append_new(store, visits(spark, 0, 38))
    new_df = VISITS.lacking(store, visits(spark, 37, 42))
    assert {file.split("/")[-2] for file in new_df.inputFiles()} == {"day=20230110"}
    assert re.search(r"PartitionFilters: \[[^]]*day#\d+ IN", get_executed_plan(new_df))
    VISITS.append_new(store, visits(spark, 37, 42))
    assert to_multiset(store.read("visits", "id bigint")) == to_multiset(
        spark.range(42)
    )


def test_row_with_null_timestamp_is_appended_only_once(spark, out):
    store = TableStore(spark, out)
    df = visits(spark, 0, 3).union(spark.sql("SELECT 3, NULL"))
    for _ in range(2):
        VISITS.append_new(store, df)
    assert to_multiset(store.read("visits", "id bigint")) == to_multiset(spark.range(4))


def test_interrupted_step_is_replayed_once_with_original_input(spark, out):
    attempts = []

    def apply_step(df, step):
        attempts.append((step, df.count()))
        if len(attempts) == 1:
            raise InterruptedError

    step_log = StepLog(TableStore(spark, out), "job", apply_step)
    with pytest.raises(InterruptedError):
        step_log.take(spark.range(3))
    for row_count in (5, 0):
        step_log.resume()
        step_log.take(spark.range(row_count))
    assert attempts == [(0, 3), (0, 3), (1, 5)]
