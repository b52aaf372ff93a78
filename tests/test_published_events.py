"""Test that published events preserve identity and order, and that their age is measured at read time."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from bindledger.catalog import JOBS
from bindledger.session import run_concurrently
from bindledger.sources import tables
from bindledger.sources.store import TableStore
from bindledger.sources.tables import get_latest_arrival
from bindledger.streaming.runner import (
    LATEST,
    TriggerConfig,
    StreamJob,
    await_consumers,
)
from tests.support import (
    NOON,
    add_file,
    to_multiset,
    batch,
    list_data_files,
    get_executed_plan,
    delete_last_commit,
    image,
    record,
    save,
    write_tables,
)

DAY = timedelta(days=1)
MICROSECOND = timedelta(microseconds=1)


def change(quote_id, **fields):
    return record("MODIFY", image({"quoteID": quote_id, **fields}, CorrelationID=""))


def test_extreme_batch_ids_preserve_identity_and_order_across_runs(
    spark, tmp_path, out
):
    id_pairs = [
        (7, 7 + 2**43),
        (2**42 - 1, 2**42),
        (-1, 0),
        (-(2**63), 2**63 - 1),
        (-(2**43), 2**43),
        (1, 2**62 + 1),
    ]
    bind_batches = [
        batch(high_id, change(str(n)), change(str(n), policyNumber="P"))
        for n, (_, high_id) in enumerate(id_pairs)
    ]
    data_dir = write_tables(tmp_path / "in", change_feed=bind_batches)
    JOBS["change_publish"](spark, data_dir, out)
    add_file(
        data_dir,
        "change_feed",
        [
            batch(low_id, *[change(str(n))] * 3)
            for n, (low_id, _) in enumerate(id_pairs)
        ],
    )
    counters_df = JOBS["stream_feed_to_lookups"](spark, data_dir, out)
    assert to_multiset(counters_df.select("ordercounter", "bindratio")) == to_multiset(
        [(len(id_pairs), 100)]
    )

    events_df = spark.read.parquet(f"{out}/events").select("batch_id", "record_index")
    assert to_multiset(events_df) == to_multiset(
        (batch_id, n)
        for pair in id_pairs
        for batch_id, size in zip(pair, (3, 2))
        for n in range(size)
    )
    add_file(out, "producer_counters", [])
    upserted_counter, daily_spend = run_concurrently(
        spark,
        lambda: JOBS["counter_upsert"](spark, out).first(),
        lambda: JOBS["stream_daily_spend"](spark, out).first(),
    )
    assert upserted_counter.bindratio == 100 and daily_spend.saves == 5 * len(id_pairs)


def test_requests_with_same_timestamp_are_consumed_in_id_order(spark, tmp_path, out):
    requests = [save(f"a{n}", quoteID=str(n)) for n in range(12)]
    requests += [save(f"b{n}", quoteID=str(n), policyNumber="P") for n in range(12)]
    JOBS["stream_requests_to_counters"](
        spark, write_tables(tmp_path / "in", api_requests=requests), out
    )
    assert to_multiset(JOBS["stream_producer_counters"](spark, out)) == to_multiset(
        [("MVR", 202301, "A", 12, 12, 100)]
    )


def test_publish_shuffles_events_once(spark, odd_dir, out, monkeypatch):
    appended_dfs = {}
    original_append = TableStore.append

    def spy_append(store, table, rows, partition_by):
        appended_dfs[table] = rows
        original_append(store, table, rows, partition_by)

    monkeypatch.setattr(TableStore, "append", spy_append)
    published = to_multiset(JOBS["change_publish"](spark, odd_dir, out))
    assert get_executed_plan(appended_dfs["events"]).count("Exchange") == 1
    assert to_multiset(JOBS["change_publish"](spark, odd_dir, out)) == published


def test_lagging_consumer_drops_and_counts_expired_events_idempotently(
    spark, tmp_path, out
):
    feed = [
        batch(1, change("old", policyNumber="P"), at=NOON - DAY - MICROSECOND),
        batch(2, change("q"), at=NOON - DAY),
        batch(3, change("q", policyNumber="expired"), at=NOON + MICROSECOND),
        batch(4, change("late", policyNumber="P"), at=NOON + 5 * DAY),
        batch(5, change("q", policyNumber="waiting"), at=NOON + 20 * DAY),
    ]
    data_dir = write_tables(tmp_path / "in", change_feed=feed)

    def run_consumer(*run_times):
        events_df = JOBS["stream_consumer_catch_up"](
            spark, data_dir, list(map(str, run_times)), 86_400, out
        )
        return to_multiset(
            events_df.select("batch_id", "read_at", "outcome", "is_current")
        )

    resumed_at = NOON + 5 * DAY
    expected = [
        (1, NOON, "expired", False),
        (2, NOON, "consumed", True),
        (3, resumed_at, "expired", False),
    ]
    expected += [(4, resumed_at, "consumed", True), (5, None, "waiting", False)]
    assert run_consumer(NOON, resumed_at) == to_multiset(expected)
    delete_last_commit(out)
    assert run_consumer(NOON + 9 * DAY) == to_multiset(expected)
    counters_df = spark.read.parquet(f"{out}/producer_counters.parquet").select(
        "ordercounter", "bindcounter"
    )
    assert to_multiset(counters_df) == to_multiset([(2, 1)])
    runs_df = (
        spark.read.parquet(f"{out}/consumer_runs")
        .orderBy("run_id")
        .select("clock", "consumed", "too_old")
    )
    assert runs_df.collect() == [
        (NOON, 1, 1),
        (resumed_at, 1, 1),
        (NOON + 9 * DAY, 0, 0),
    ]


def test_read_time_defaults_to_wall_clock(spark, tmp_path, out):
    start = datetime.now(UTC).replace(tzinfo=None, microsecond=0)
    feed = [
        batch(1, change("old"), at=start - 2 * DAY),
        batch(2, change("new"), at=start),
    ]
    events_df = JOBS["stream_consumer_catch_up"](
        spark, write_tables(tmp_path, change_feed=feed), [], 86_400, out
    )
    (fresh_event,) = JOBS["stream_fresh_events"](spark, out, output_dir=out).collect()
    end = datetime.now(UTC).replace(tzinfo=None)
    assert dict(events_df.select("quoteid", "outcome").collect()) == {
        "old": "expired",
        "new": "consumed",
    }
    assert all(start <= event.read_at <= end for event in events_df.collect())
    assert (
        fresh_event.quoteid == "new"
        and 0 < fresh_event.age_seconds <= (end - start).total_seconds()
    )
    delete_last_commit(out)
    assert JOBS["stream_fresh_events"](spark, out, output_dir=out).collect() == [
        fresh_event
    ]


def test_latest_arrival_is_read_from_parquet_footers_only(spark, tmp_path, out):
    for days in (1, 3, 2):
        add_file(
            tmp_path,
            "change_feed",
            [batch(n, at=NOON + days * DAY - n * MICROSECOND) for n in range(50)],
        )
    # Intentionally zero out the data pages so only the footers are readable.
    for file in list_data_files(tmp_path):
        content = file.read_bytes()
        footer_offset = len(content) - 8 - int.from_bytes(content[-8:-4], "little")
        file.write_bytes(
            content[:4] + bytes(footer_offset - 4) + content[footer_offset:]
        )
    StreamJob(spark, str(tmp_path), out, TriggerConfig()).subscribe(
        "events", "change_feed", LATEST
    )
    (subscription,) = spark.read.parquet(f"{out}/state/subscriptions/events").collect()
    assert subscription.since == NOON + 3 * DAY + MICROSECOND


@pytest.mark.parametrize(
    "options", [{"write_statistics": False}, {"coerce_timestamps": "ms"}]
)
def test_latest_arrival_scans_files_without_usable_footer_stats(
    spark, tmp_path, options
):
    add_file(tmp_path, "change_feed", [batch(1)])
    pq.write_table(
        pa.table({"arrived_at": [NOON + DAY]}),
        tmp_path / "change_feed.parquet/other.parquet",
        **options,
    )
    assert get_latest_arrival(spark, str(tmp_path), "change_feed") == NOON + DAY


@pytest.mark.parametrize("max_unopened", [1, 100])
def test_subscribe_from_latest_skips_backlog_and_reads_new_files(
    spark, tmp_path, out, monkeypatch, max_unopened
):
    monkeypatch.setattr(tables, "MAX_UNOPENED_FILES", max_unopened)
    feed_dir = tmp_path / "feeds 100%"
    add_file(feed_dir, "change_feed", [batch(batch_id) for batch_id in range(100)])
    add_file(feed_dir, "change_feed", [batch(100)])
    largest_file = feed_dir / "change_feed.parquet/part-0.parquet"
    content = largest_file.read_bytes()
    footer_size = 8 + int.from_bytes(content[-8:-4], "little")
    # Intentionally zero out the data pages so only the footer is readable.
    largest_file.write_bytes(
        content[:4].ljust(len(content) - footer_size, b"\0") + content[-footer_size:]
    )

    job = StreamJob(spark, str(feed_dir), out, TriggerConfig())
    stream_df = job.subscribe("copy", "change_feed", LATEST)
    add_file(
        feed_dir, "change_feed", [batch(101, at=NOON - DAY), batch(102, at=NOON + DAY)]
    )
    await_consumers(job.to_table("copy", stream_df, []))
    assert to_multiset(
        spark.read.parquet(f"{out}/copy").select("batch_id")
    ) == to_multiset([(102,)])
