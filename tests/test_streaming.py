"""Tests that streaming results are independent of input order, batching, restarts and replays."""

from __future__ import annotations

import json
import logging
import os
import random
import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date, timedelta
from decimal import Decimal
from pathlib import Path

import pytest

from bindledger.catalog import JOBS
from bindledger.plans.changes import change_publish
from bindledger.sources.schemas import TABLES
from bindledger.sources.tables import read_table
from bindledger.streaming import live_path
from bindledger.streaming.runner import TriggerConfig
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    ABSENT,
    NOON,
    SQL,
    add_file,
    assert_matches_sql,
    to_multiset,
    batch,
    call,
    list_data_files,
    event,
    delete_last_commit,
    image,
    log_row,
    record,
    run_concurrently,
    run_sql,
    save,
    write_tables,
)

STREAMING_JOBS = [name for name in JOBS if name.startswith("stream_")]
STREAMED_TABLES = (
    "api_requests",
    "change_feed",
    "producer_events",
    "order_log",
    "audit_log",
)
ONE_FILE_PER_TRIGGER = TriggerConfig(max_bytes=1)
HOUR = timedelta(hours=1)


def assert_equals_batch_publishing(result_df, data_dir):
    published_df = change_publish(result_df.sparkSession, data_dir).select(
        result_df.columns[:-1]
    )
    assert to_multiset(result_df.drop("audited")) == to_multiset(published_df)
    successes = (
        run_sql(data_dir, SQL["publish_audit"]).filter("status = 'Success'").fetchall()
    )
    audited_df = result_df.where("audited").select("batch_id", "record_index")
    assert to_multiset(audited_df) == to_multiset(row[:2] for row in successes)


@pytest.fixture(scope="module")
def interrupted_runs(request, spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("streams")

    def check_job(name):
        rows_by_table = generate_edge_case_tables()
        for table in STREAMED_TABLES:
            random.Random(name).shuffle(rows_by_table[table])
        first_third = {table: rows_by_table[table][::3] for table in STREAMED_TABLES}
        data_dir = write_tables(root / name, **rows_by_table | first_third)
        out = str(root / name / "out")
        JOBS[name](spark, data_dir, output_dir=out, pace=ONE_FILE_PER_TRIGGER)
        for part in (1, 2):
            for table in STREAMED_TABLES:
                add_file(data_dir, table, rows_by_table[table][part::3])
            delete_last_commit(out)
            JOBS[name](spark, data_dir, output_dir=out, pace=ONE_FILE_PER_TRIGGER)
        result_df = JOBS[name](spark, data_dir, output_dir=out)
        if name in SQL:
            assert_matches_sql(result_df, data_dir, SQL[name])
        else:
            assert_equals_batch_publishing(result_df, data_dir)

    yield from run_concurrently(request, check_job)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_result_is_unaffected_by_input_order_restarts_and_replays(
    request, interrupted_runs, name
):
    interrupted_runs[request.node.name].result()


@pytest.fixture(scope="module")
def runs_without_files(request, spark, tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("no_files")
    for table in TABLES:
        (data_dir / f"{table}.parquet").mkdir()

    def check_job(name):
        assert JOBS[name](spark, str(data_dir)).collect() == []

    yield from run_concurrently(request, check_job)


@pytest.mark.parametrize("name", STREAMING_JOBS)
def test_empty_source_directory_returns_no_rows(request, runs_without_files, name):
    runs_without_files[request.node.name].result()


def test_item_table_is_plain_parquet_and_only_affected_partitions_are_rewritten(
    spark, tmp_path, out
):
    add_file(
        tmp_path,
        "quote_store",
        [{"pk": "old", "sk": "MVR", "totalcharge": 1, "charge": 9}],
    )
    add_file(
        tmp_path,
        "report_costs",
        [{"basestate": "OH", "reporttype": "MVR", "costperreport": 5}],
    )
    (tmp_path / "api_requests.parquet").mkdir()
    assert JOBS["stream_save_quotes"](spark, str(tmp_path), out).count() == 1
    for day, quote_id in enumerate(["001", "002", "002"]):
        files_before = list_data_files(f"{out}/quote_items")
        add_file(
            tmp_path,
            "api_requests",
            [save(f"r{day}", NOON + timedelta(days=day), quoteID=quote_id)],
        )
        JOBS["stream_save_quotes"](spark, str(tmp_path), out)
    items_df = spark.read.parquet(f"{out}/quote_items").select(
        "pk", "totalcharge", "charge"
    )
    assert to_multiset(items_df) == to_multiset(
        [("old", 1, 9), ("001", 5, 5), ("002", 10, 15)]
    )
    assert len(files_before - list_data_files(out)) == 1


def test_streaming_and_batch_jobs_share_audit_event_and_log_tables(
    spark, tmp_path, out
):
    change = record("INSERT", image())
    data_dir = write_tables(
        tmp_path / "in", change_feed=[batch(1, change)], api_requests=[call("r1", "")]
    )
    JOBS["stream_fan_out"](spark, data_dir, output_dir=out)
    add_file(data_dir, "change_feed", [batch(2, change)])
    assert JOBS["audit_append"](spark, data_dir, out).count() == 3
    assert JOBS["land_order_log"](spark, data_dir, out).count() == 2
    written_df = JOBS["stream_fan_out"](spark, data_dir, output_dir=out)
    assert to_multiset(written_df.select("consumer", "written_rows")) == to_multiset(
        [("events", 2), ("log", 2)]
    )
    assert spark.read.parquet(f"{out}/audit").count() == 3


def test_published_events_update_counters_and_lookups(spark, tmp_path, out):
    params = {
        "reporttype": "MVR",
        "ordermonth": "1",
        "orderyear": "2023",
        "producercode": "",
    }
    updated_image = image({"producerCode": None, "policyNumber": "P"})
    data_dir = write_tables(
        tmp_path / "in",
        change_feed=[
            batch(9, record("INSERT", image())),
            batch(10, record("MODIFY", updated_image), record("REMOVE")),
        ],
        ratio_lookups=[
            {"lookup_id": 1, "params": params},
            {"lookup_id": 2, "params": params | {"producercode": "A"}},
        ],
    )
    key = ("v0ProducerCode#MVR", "OrderMonth#1#OrderYear#2023#ProducerCode#")
    assert to_multiset(
        JOBS["stream_feed_to_lookups"](spark, data_dir, out)
    ) == to_multiset([(*key, 1, 1, 100, 1)])
    result_df = JOBS["bind_ratio_lookup"](spark, data_dir, out)
    assert to_multiset(result_df) == to_multiset(
        spark.read.parquet(f"{out}/lookup_answers")
    )
    assert dict(result_df.select("lookup_id", "bindratio").collect()) == {
        1: 100,
        2: None,
    }
    assert JOBS["stream_fresh_events"](spark, out, clock=str(NOON)).count() == 2


def test_each_consumer_retains_its_initial_starting_position(spark, tmp_path, out):
    def add_input_files(source_id, arrived_at):
        add_file(
            tmp_path,
            "change_feed",
            [batch(source_id, record("INSERT", image()), at=arrived_at)],
        )
        add_file(tmp_path, "producer_events", [event(source_id, arrived_at)])

    add_input_files(1, NOON)
    JOBS["stream_from_latest"](
        spark, str(tmp_path), "latest", ["events", "fresh"], output_dir=out
    )
    JOBS["stream_from_latest"](
        spark, str(tmp_path), "2023-01-10T13:00+01:00", ["log"], output_dir=out
    )
    add_input_files(2, NOON - timedelta(microseconds=1))
    add_input_files(3, NOON + timedelta(microseconds=1))
    written_df = JOBS["stream_from_latest"](
        spark, str(tmp_path), "first", output_dir=out
    )
    assert to_multiset(written_df.select("consumer", "source_id")) == to_multiset(
        [("events", 3), ("fresh", 3), ("log", 1), ("log", 3)]
    )
    assert to_multiset(
        spark.read.parquet(f"{out}/audit").select("entry_id")
    ) == to_multiset([("3/0",)])


def test_counter_table_drops_empty_month_partition(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", producer_events=[event(1)])
    JOBS["stream_producer_counters"](spark, data_dir, out)
    add_file(
        data_dir,
        "producer_events",
        [event(2, firstOrderDate="2/1/2023", policyNumber="P")],
    )
    JOBS["stream_producer_counters"](spark, data_dir, out)
    counters_df = spark.read.parquet(f"{out}/counters").select(
        "order_month", "ordercounter", "bindratio"
    )
    assert to_multiset(counters_df) == to_multiset([(202302, 1, 100)])


def test_start_from_latest_skips_only_records_before_first_run(spark, tmp_path, out):
    change = record("INSERT", image())
    data_dir = write_tables(tmp_path / "in", change_feed=[batch(2, change)])
    assert JOBS["stream_change_publish"](spark, data_dir, True, out).isEmpty()
    add_file(
        data_dir, "change_feed", [batch(2, change), batch(1, change, at=NOON + HOUR)]
    )
    events_df = JOBS["stream_change_publish"](spark, data_dir, True, out)
    assert to_multiset(events_df.select("batch_id", "audited")) == to_multiset(
        [(1, True)]
    )


def test_stopped_consumer_catches_up_without_affecting_other_consumer(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path / "in", change_feed=[batch(1, record("INSERT", image()))]
    )
    events_only_df = JOBS["stream_fan_out"](spark, data_dir, ["events"], out)
    assert to_multiset(
        events_only_df.select("consumer", "written_rows")
    ) == to_multiset([("events", 1)])
    event_files = list_data_files(f"{out}/events")
    both_consumers_df = JOBS["stream_fan_out"](spark, data_dir, ["log"], out)
    assert to_multiset(
        both_consumers_df.select("consumer", "written_rows")
    ) == to_multiset([("events", 1), ("log", 1)])
    assert list_data_files(f"{out}/events") == event_files


def test_batch_size_is_limited_and_stale_event_count_is_logged(
    spark, tmp_path, out, caplog
):
    data_dir = write_tables(tmp_path / "in", producer_events=[event(1)])
    add_file(data_dir, "producer_events", [event(2) | {"read_at": NOON + 25 * HOUR}])
    with caplog.at_level(logging.INFO, "bindledger"):
        fresh_df = JOBS["stream_fresh_events"](
            spark, data_dir, output_dir=out, pace=ONE_FILE_PER_TRIGGER
        )
    assert fresh_df.count() == 1 and "1 events were too old" in caplog.text
    assert Path(out, "checkpoints/consumed_events/commits/1").exists()


def test_restored_file_with_old_modification_time_is_read(spark, tmp_path, out):
    data_dir = write_tables(tmp_path / "in", producer_events=[event(1)])
    JOBS["stream_fresh_events"](spark, data_dir, output_dir=out)
    add_file(data_dir, "producer_events", [event(2)])
    os.utime(f"{data_dir}/producer_events.parquet/part-1.parquet", (1e9, 1e9))
    assert JOBS["stream_fresh_events"](spark, data_dir, output_dir=out).count() == 2


def test_running_stream_updates_output_table_after_each_batch(spark, tmp_path, out):
    def wait_for_batch(batch_id):
        deadline = time.monotonic() + 300
        while not Path(out, f"checkpoints/counters/commits/{batch_id}").exists():
            assert time.monotonic() < deadline and not job_future.done()
            time.sleep(0.1)
        return spark.read.parquet(f"{out}/counters").first().ordercounter

    data_dir = write_tables(tmp_path / "in", producer_events=[event(1)])
    with ThreadPoolExecutor() as pool:
        job_future = pool.submit(
            JOBS["stream_producer_counters"],
            spark,
            data_dir,
            out,
            TriggerConfig(every="1 second"),
        )
        try:
            assert wait_for_batch(0) == 1
            add_file(data_dir, "producer_events", [event(2, quoteID="002")])
            assert wait_for_batch(1) == 2
        finally:
            for query in spark.streams.active:
                query.stop()
    assert job_future.result().count() == 1


def test_cycle_is_billed_on_close_and_corrections_rewrite_only_that_cycle(
    spark, tmp_path, out
):
    def ingest_and_get_bills(*rows):
        add_file(tmp_path, "order_log", rows)
        bills_df = JOBS["stream_cycle_close"](spark, str(tmp_path), output_dir=out)
        return dict(bills_df.select("log_type", "totalamount").collect())

    close_day_row = log_row("002", log_type="clue", ingestion_yyyymmdd=20230331)
    assert ingest_and_get_bills(log_row("001"), close_day_row) == {}
    next_day_row = log_row(
        "003", firstorderdate=date(2023, 4, 1), ingestion_yyyymmdd=20230401
    )
    assert ingest_and_get_bills(next_day_row) == {"mvr": 5, "clue": 5}
    unaffected_files = list_data_files(f"{out}/producer_reports/log_type=clue")
    after_close_row = log_row("005", log_type="clue", ingestion_yyyymmdd=20230401)
    assert ingest_and_get_bills(log_row("004"), after_close_row) == {
        "mvr": 10,
        "clue": 5,
    }
    assert unaffected_files <= list_data_files(out)


def test_late_event_merges_sessions_across_midnight_without_rewriting_other_partitions(
    spark, tmp_path, out
):
    midnight = NOON + 12 * HOUR
    minute = timedelta(minutes=1)
    earlier_day = NOON - 72 * HOUR
    before_midnight = midnight - 25 * minute
    after_midnight = midnight + 25 * minute
    add_file(
        tmp_path,
        "producer_events",
        [
            event(n, ts)
            for n, ts in enumerate([earlier_day, before_midnight, after_midnight])
        ],
    )
    assert (
        JOBS["stream_quote_sessions"](spark, str(tmp_path), output_dir=out).count() == 3
    )
    unaffected_files = list_data_files(f"{out}/sessions/session_day=20230107")
    add_file(tmp_path, "producer_events", [event(3, midnight)])
    for _ in range(2):
        JOBS["stream_quote_sessions"](spark, str(tmp_path), output_dir=out)
        sessions_df = spark.read.parquet(f"{out}/sessions").select(
            "session_start", "session_end", "event_count"
        )
        assert to_multiset(sessions_df) == to_multiset(
            [(earlier_day, earlier_day, 1), (before_midnight, after_midnight, 3)]
        )
        delete_last_commit(out)
    assert unaffected_files and unaffected_files <= list_data_files(out)


def test_late_log_row_updates_audit_match_in_output_table(spark, tmp_path, out):
    def run_audit_match():
        JOBS["stream_audit_match"](spark, data_dir, output_dir=out)
        return dict(
            spark.read.parquet(f"{out}/audit_matches")
            .select("pk", "log_rows")
            .collect()
        )

    # The second publish is one minute before a UTC week boundary; its log rows fall in the next week.
    publish_times = {
        "1": "2023-01-10 07:00:00.000000",
        "2": "2023-01-15 18:59:00.000000",
    }
    audit_rows = [
        {"pk": pk, "sk": sk, "status": "Success", "correlationid": pk}
        for pk, sk in publish_times.items()
    ]
    data_dir = write_tables(tmp_path / "in", audit_log=audit_rows)
    assert run_audit_match() == {"1": 0, "2": 0}
    unaffected_files = list_data_files(f"{out}/audit_matches/audit_day=20230110")
    for expected_count in (1, 2):
        add_file(
            data_dir,
            "order_log",
            [log_row("2", correlationid="2", currenttimestamp=NOON + 132 * HOUR)],
        )
        assert run_audit_match() == {"1": 0, "2": expected_count}
    assert unaffected_files and unaffected_files <= list_data_files(out)


def test_late_rejected_requests_set_alarm_in_output_table(spark, tmp_path, out):
    def ingest_and_get_windows(*requests):
        add_file(tmp_path, "api_requests", requests)
        JOBS["stream_failure_rates"](spark, str(tmp_path), output_dir=out)
        return to_multiset(
            spark.read.parquet(f"{out}/failure_windows").select(
                "calls", "failure_rate", "alarm"
            )
        )

    assert ingest_and_get_windows(save("r0")) == to_multiset([(1, 0.0, False)] * 4)
    assert ingest_and_get_windows(
        *(call(f"r{n}", "") for n in (1, 2, 3))
    ) == to_multiset([(4, 0.75, True)] * 4)


def test_stream_reads_partitioned_log_written_by_another_stream(spark, tmp_path, out):
    change = record("INSERT", image(costPerReport=4))
    feed = [batch(1, change), batch(2, change, at=NOON + timedelta(days=90))]
    JOBS["stream_fan_out"](
        spark, write_tables(tmp_path / "in", change_feed=feed), ["log"], out
    )
    bills_df = JOBS["stream_cycle_close"](spark, out, pace=ONE_FILE_PER_TRIGGER)
    assert to_multiset(bills_df) == to_multiset(
        [("mvr", 202301, "A", date(2023, 3, 31), 1, 0, 0, 4.0)]
    )


def test_live_pipeline_writes_every_stage(spark, tmp_path, out):
    data_dir = write_tables(
        tmp_path / "in",
        api_requests=[
            save("r1"),
            save("r2", NOON + 2 * HOUR, producerCode=ABSENT),
            call("r3", ""),
        ],
        report_costs=[
            {"basestate": "OH", "reporttype": "MVR", "costperreport": Decimal("2.5")}
        ],
    )
    JOBS["stream_requests_to_counters"](spark, data_dir, out)
    last_request = save("r4", NOON + 3 * HOUR, policyNumber="P1", score=0.5)
    add_file(data_dir, "api_requests", [last_request])
    delete_last_commit(out)
    counters_df = JOBS["stream_requests_to_counters"](spark, data_dir, out)
    assert to_multiset(counters_df) == to_multiset(
        [("MVR", 202301, "A", 1, 1, 100, Decimal("7.5"))]
    )

    items_df = spark.read.parquet(f"{out}/quote_items").select(
        "saves", "totalcharge", "charge", "payload"
    )
    assert to_multiset(items_df) == to_multiset(
        [(3, Decimal("7.5"), 5, last_request["body"])]
    )
    changes_df = spark.read.parquet(f"{out}/item_changes").select(
        "request_id", "event_name"
    )
    assert to_multiset(changes_df) == to_multiset(
        [("r1", "INSERT"), ("r2", "MODIFY"), ("r4", "MODIFY")]
    )
    events = spark.read.parquet(f"{out}/events").orderBy("arrived_at").collect()
    assert [row.key for row in events] == ["A", "A"]
    fields = json.loads(events[1].value)["billing"]
    assert (fields["totalCharge"], fields["charge"], fields["score"]) == (7.5, 5, 0.5)
    log_df = read_table(spark, out, "order_log").select(
        "log_type", "correlationid", "totalcharge"
    )
    assert to_multiset(log_df) == to_multiset([("mvr", "r1", 2.5), ("mvr", "r4", 7.5)])
    audit_df = spark.read.parquet(f"{out}/audit").select("pk", "reason")
    assert to_multiset(audit_df) == to_multiset(
        [("001", None), ("MVR#Failure", "bad_payload"), ("UNKNOWN#Failure", "bad_json")]
    )


def test_live_pipeline_does_not_recount_saves_or_recompute_totals(
    spark, tmp_path, out, monkeypatch
):
    dataframe_cls = type(spark.range(0))
    counted_columns = []
    totals_recomputed = []
    original_count = dataframe_cls.count
    original_pipeline_count = live_path.LivePipeline._count

    def count_spy(df):
        counted_columns.extend(df.columns)
        return original_count(df)

    def pipeline_count_spy(pipeline, batch_id, saves, totals):
        totals_recomputed.append(
            not set(saves.inputFiles()).isdisjoint(totals.after.inputFiles())
        )
        original_pipeline_count(pipeline, batch_id, saves, totals)

    monkeypatch.setattr(dataframe_cls, "count", count_spy)
    monkeypatch.setattr(live_path.LivePipeline, "_count", pipeline_count_spy)
    data_dir = write_tables(
        tmp_path / "in", api_requests=[save("r1"), save("r2", policyNumber="P1")]
    )
    counters_df = JOBS["stream_requests_to_counters"](spark, data_dir, out)
    assert to_multiset(counters_df) == to_multiset([("MVR", 202301, "A", 1, 1, 100, 0)])
    assert totals_recomputed == [False] and "request_id" not in counted_columns


def test_later_unpublished_charges_are_subtracted_with_ties_duplicates_and_nulls(spark):
    # Each quote was last published by request r5. Every unpublished request has a charge of 1.
    cases = {
        "none": (NOON, [], 10),
        "earlier": (NOON, [(NOON - HOUR, "r9"), (None, "r9")], 10),
        "later twice": (NOON, [(NOON + HOUR, "r1")] * 2, 8),
        "tied": (NOON, [(NOON, "r4"), (NOON, "r6")], 9),
        "timeless": (None, [(None, "r4"), (None, "r6")], 9),
        None: (NOON, [(NOON + HOUR, None)], 9),
    }
    totals_df = spark.createDataFrame(
        [
            (
                quote_id,
                "MVR",
                (published_at, "r5", quote_id, 202301, False),
                max(filter(None, dict(requests)), default=None),
                10,
            )
            for quote_id, (published_at, requests, _) in cases.items()
        ],
        "pk string, sk string, last_published struct<received_at:timestamp_ntz, request_id:string,"
        " producercode:string, order_month:int, bound:boolean>, last_unpublished_at timestamp_ntz,"
        " totalcharge int",
    )
    unpublished_df = spark.createDataFrame(
        [
            (quote_id, "MVR", *sort_key, 1)
            for quote_id, (_, requests, _) in cases.items()
            for sort_key in requests
        ],
        "quoteid string, reporttype string, received_at timestamp_ntz, request_id string,"
        " currentrequestcharge int",
    )
    by_producer = live_path._to_counter_contributions(
        totals_df, unpublished_df
    ).groupBy("producercode")
    expected = [(quote_id, 1, charge) for quote_id, (_, _, charge) in cases.items()]
    assert to_multiset(by_producer.sum("ordercounter", "totalcharge")) == to_multiset(
        expected
    )
