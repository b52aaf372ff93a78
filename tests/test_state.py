"""Tests that keyed state and incremental tables survive restarts and replays, and process only a step's keys."""

from __future__ import annotations

import re
from collections import Counter
from contextlib import closing
from datetime import timedelta
from pathlib import Path

import pytest

from bindledger.catalog import JOBS
from bindledger.sources import state as batch_state
from bindledger.sources.current import IncrementalTable, make_sum_merge
from bindledger.sources.state import BucketedState
from bindledger.sources.store import TableStore, TableInUseError
from bindledger.streaming.state import StreamState
from tests.support import (
    NOON,
    add_file,
    to_multiset,
    list_data_files,
    get_executed_plan,
    save,
    settings,
    write_tables,
)


def add_up(rows):
    return rows.groupBy("key").sum("value").toDF("key", "value")


def make_unit_value_rows(spark, keys):
    key_literals = ", ".join("NULL" if key is None else f"'{key}'" for key in keys)
    return spark.sql(
        f"SELECT explode(CAST(array({key_literals}) AS array<string>)) AS key, 1L AS value"
    )


def make_random_key_rows(spark, stop, step=1):
    return spark.range(0, stop, step, 2).selectExpr(
        "md5(string(id)) AS key", "1L AS value"
    )


@pytest.mark.parametrize("kind", [BucketedState, StreamState])
def test_step_reads_same_state_after_replay_or_restart(spark, tmp_path, kind):
    store = TableStore(spark, str(tmp_path / "it's 100% odd"))
    keys_by_step = [["a", "b", None], ["a", "a", "c"], [], [None, "b", "c", "d"]]
    state = kind(store, "sums", ["key"], add_up)
    for step, interruption in [
        (0, ""),
        (0, ""),
        (1, "stop early"),
        (1, "restart"),
        (1, ""),
        (2, ""),
        (3, "restart"),
    ]:
        prior_counts = Counter(
            key
            for keys in keys_by_step[:step]
            for key in keys
            if key in keys_by_step[step]
        )
        before_df, after_df, save_step = state.revise(
            step, make_unit_value_rows(spark, keys_by_step[step])
        )
        assert dict(before_df.collect()) == prior_counts and dict(
            after_df.collect()
        ) == prior_counts + Counter(keys_by_step[step])
        if interruption != "stop early":
            save_step()
        if interruption and kind is StreamState:
            state.close()
            state = kind(store, "sums", ["key"], add_up)
    assert not list_data_files(store.path("state/sums/inbox"))


def test_state_store_io_for_random_keys_is_independent_of_state_size(spark, out):
    def measure_batch_io(state_size):
        with closing(
            StreamState(TableStore(spark, out), f"sums{state_size}", ["key"], add_up)
        ) as state:
            state.revise(0, make_random_key_rows(spark, state_size)).save()
            before_df, _, save_step = state.revise(
                1, make_random_key_rows(spark, 10_000, 10)
            )
            save_step()
            assert before_df.count() == 1_000
            (query,) = spark.streams.active
            *_, lookup_progress, save_progress = (
                progress for progress in query.recentProgress if progress.numInputRows
            )
        metric_names = (
            "rocksdbGetCount",
            "rocksdbPutCount",
            "rocksdbTotalBytesReadThroughIterator",
        )
        return [
            sum(
                progress.stateOperators[0].customMetrics[name]
                for progress in (lookup_progress, save_progress)
            )
            for name in metric_names
        ]

    gets, puts, scanned_bytes = measure_batch_io(10_000)
    assert [gets, puts, scanned_bytes] == measure_batch_io(100_000)
    assert 2_000 <= puts <= gets <= 4_000 and not scanned_bytes
    assert list(Path(out).rglob("*.changelog"))


def test_bucketed_state_is_pruned_for_few_keys_and_never_shuffled(
    spark, out, monkeypatch
):
    state = BucketedState(TableStore(spark, out), "sums", ["key"], add_up)
    state.revise(0, make_random_key_rows(spark, 20_000)).save()
    lookup_df = TableStore(spark, out).replace("asked", make_random_key_rows(spark, 2))
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "5",
        },
    ):
        plan = get_executed_plan(state.latest(1, lookup_df))
        assert "Exchange" not in plan and re.search(
            "SelectedBucketsCount: [12] out of 8", plan
        )
        monkeypatch.setattr(batch_state, "MAX_PUSHED_KEYS", 1)
        joined_df = state.latest(1, lookup_df)
        above_state_scan, above_lookup_scan, _ = get_executed_plan(joined_df).split(
            "FileScan"
        )
    assert (
        "Exchange" not in above_state_scan
        and "Bucketed: true" in above_lookup_scan
        and "Exchange" in above_lookup_scan
    )
    assert (
        to_multiset(joined_df) == to_multiset(lookup_df)
        and not spark.catalog.listTables()
    )


def test_bucketed_state_resumes_from_snapshots_after_replay(spark, out, monkeypatch):
    monkeypatch.setattr(batch_state, "STEPS_PER_SNAPSHOT", 2)
    state = BucketedState(TableStore(spark, out), "sums", ["key"], add_up)
    keys_by_step = [["a", "idle", None], ["a", "b"], ["a", "c"], ["a", None], []]
    for step in [0, 1, 2, 2, 3, 4]:
        prior_counts = Counter(
            key
            for keys in keys_by_step[:step]
            for key in keys
            if key in keys_by_step[step]
        )
        before_df, _, save_step = state.revise(
            step, make_unit_value_rows(spark, keys_by_step[step])
        )
        assert dict(before_df.collect()) == prior_counts
        save_step()
    totals = Counter(key for keys in keys_by_step for key in keys)
    latest_df = state.latest(5, make_unit_value_rows(spark, totals))
    assert to_multiset(latest_df) == to_multiset(totals.items())
    assert spark.read.parquet(*latest_df.inputFiles()).count() == len(totals)


def test_incremental_table_updates_and_clears_null_partition(spark, out):
    table = IncrementalTable(
        TableStore(spark, out), "sums", make_sum_merge(["month"], ["value"]), "month"
    )
    for step, (value, expected) in enumerate(
        [(1, [(None, 1)]), (2, [(None, 3)]), (-3, [])]
    ):
        table.add(step, spark.sql(f"SELECT int(NULL) AS month, {value} AS value"))
        assert to_multiset(table.read()) == to_multiset(expected)


def test_incremental_table_recovers_from_interrupted_partition_overwrite(spark, out):
    def make_df(*values):
        return spark.sql(
            f"VALUES {', '.join(map(str, values))} AS rows(month, key, value)"
        )

    table = IncrementalTable(
        TableStore(spark, out),
        "sums",
        make_sum_merge(["month", "key"], ["value"]),
        "month",
    )
    table.add(0, make_df((1, "a", 1), (1, "b", 2), (2, "a", 4), (3, "a", 8)))
    unaffected_files = list_data_files(f"{out}/sums/month=3")
    for _ in range(2):
        table.add(1, make_df((1, "a", 16), (2, "a", -4)))
        assert to_multiset(table.read()) == to_multiset(
            [(1, "a", 17), (1, "b", 2), (3, "a", 8)]
        )
        for file in list_data_files(f"{out}/sums/month=1"):
            file.unlink()
    assert unaffected_files <= list_data_files(out)


def test_incremental_run_preserves_unaffected_partitions_and_state_files(
    spark, tmp_path, out
):
    def make_quote_fields(month):
        return {"quoteID": f"q{month}", "firstOrderDate": f"{month}/10/2022"}

    stored_items = [
        {
            "pk": f"q{n}",
            "sk": "MVR",
            "payload": save("", **make_quote_fields(n))["body"],
        }
        for n in (10, 11, 12)
    ]
    requests = [
        save(f"r{n}", NOON + timedelta(days=31 * n), quoteID=str(n)) for n in range(3)
    ]
    data_dir = write_tables(
        tmp_path / "in", api_requests=requests, quote_store=stored_items
    )
    JOBS["save_quotes"](spark, data_dir, out)
    item_files = list_data_files(f"{out}/quote_items")
    state_files = list_data_files(f"{out}/state/item_totals")
    next_day = NOON + timedelta(days=63)
    add_file(
        data_dir,
        "api_requests",
        [
            save(quote_id, next_day, quoteID=quote_id)
            for quote_id in ("2", "q12", "new")
        ],
    )
    items_df = JOBS["save_quotes"](spark, data_dir, out)
    assert to_multiset(items_df.select("pk", "saves")) == to_multiset(
        [("q10", 0), ("q11", 0), ("q12", 1), ("0", 1), ("1", 1), ("2", 2), ("new", 1)]
    )
    assert (
        len(item_files) == 6
        and len(item_files - list_data_files(out)) == 2
        and state_files <= list_data_files(out)
    )


def test_job_fails_before_writing_to_table_owned_by_another_job(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", api_requests=[save("r1")])
    JOBS["stream_requests_to_counters"](spark, data_dir, out)
    files_before = list_data_files(out)
    for name in ("save_quotes", "stream_save_quotes", "stream_producer_counters"):
        with pytest.raises(
            TableInUseError, match="kept by stream_requests_to_counters"
        ):
            JOBS[name](spark, data_dir, out)
    assert list_data_files(out) == files_before and not spark.streams.active
    with pytest.raises(TableInUseError, match="another job"):
        JOBS["stream_feed_to_lookups"](spark, data_dir, data_dir)
