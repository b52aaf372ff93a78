"""Streaming jobs over the change feed. They write the same tables, in the same way, as the batch jobs."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.functions.money import MONEY
from bindledger.operators import changes
from bindledger.operators.changes import RECORD_ID
from bindledger.operators.counters import look_up_counters
from bindledger.plans.changes import land_records, publish_records
from bindledger.sources.store import TableStore
from bindledger.sources.tables import ingest_table
from bindledger.sources.trail import AUDIT_TABLE, EVENTS, read_log
from bindledger.streaming.events import (
    LOOKUP_COUNTERS,
    MAX_AGE_SECONDS,
    lookup_counters,
    read_consumed,
    start_counting,
    start_fresh_consumer,
)
from bindledger.streaming.runner import (
    FIRST,
    LATEST,
    Consumer,
    TriggerConfig,
    StreamJob,
    await_consumers,
)

_WRITERS = {"events": publish_records, "log": land_records}
_SAVE_KEY = ("quoteid", "reporttype", "correlationid")


def _start_consumer(job: StreamJob, consumer_name: str, start: str = FIRST) -> Consumer:
    write_batch = _WRITERS[consumer_name]
    feed = job.subscribe(consumer_name, "change_feed", start)
    return job.for_each_batch(
        consumer_name,
        feed,
        lambda records, _: write_batch(job.store, records),
        changes.triage,
    )


@contextmanager
def publish_feed(
    store: TableStore, data_dir: str, pace: TriggerConfig
) -> Iterator[None]:
    """Publish the change feed backlog and, if ``pace`` has a trigger interval, keep publishing until exit."""
    catch_up_job = StreamJob(store.spark, data_dir, store.root, pace.until_caught_up())
    await_consumers(_start_consumer(catch_up_job, "events"))
    if not pace.every:
        yield
        return
    publisher = _start_consumer(
        StreamJob(store.spark, data_dir, store.root, pace), "events"
    )
    try:
        yield
    finally:
        publisher.query.stop()
        await_consumers(publisher)


def read_published(store: TableStore) -> DataFrame:
    """Read the stored events that were published from the change feed."""
    schema = (
        "batch_id bigint, record_index int, arrived_at timestamp_ntz, key string, value string,"
        f" quoteid string, reporttype string, correlationid string, currentrequestcharge {MONEY}"
    )
    return store.read(EVENTS.name, schema).where("batch_id IS NOT NULL")


def _read_consumer_outputs(store: TableStore) -> DataFrame:
    """Union the outputs of the publisher and the log writer under a common schema."""
    events = read_published(store).selectExpr(
        "'events' AS consumer",
        *RECORD_ID,
        "arrived_at",
        *_SAVE_KEY,
        "key AS producercode",
        "currentrequestcharge",
    )
    order_log = read_log(store, "feed").selectExpr(
        "'log'",
        "bigint(substring_index(source_id, '/', 1))",
        "int(substring_index(source_id, '/', -1))",
        "currenttimestamp",
        *_SAVE_KEY,
        "producercode",
        f"CAST(billingamount AS {MONEY})",
    )
    return events.union(order_log)


def stream_change_publish(
    spark: SparkSession,
    data_dir: str,
    from_latest: bool = False,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish enriched events continuously, with an audit trail, and return the events.

    With ``from_latest``, changes that arrived before the job was first started are skipped.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    await_consumers(_start_consumer(job, "events", LATEST if from_latest else FIRST))

    audit = job.store.read(
        AUDIT_TABLE.name, "origin string, entry_id string, status string"
    )
    successes = audit.where("origin = 'publish' AND status = 'Success'")
    events = read_published(job.store).join(
        successes, changes.format_record_id() == F.col("entry_id"), "left"
    )
    return events.selectExpr(
        *RECORD_ID,
        "key AS partition_key",
        *_SAVE_KEY,
        "currentrequestcharge",
        "value AS event_json",
        "entry_id IS NOT NULL AS audited",
    )


def stream_fan_out(
    spark: SparkSession,
    data_dir: str,
    consumers: Sequence[str] = ("events", "log"),
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
    start: str = FIRST,
) -> DataFrame:
    """Fan out the change feed to the event publisher and the log writer, and aggregate each one's output.

    Each consumer has its own checkpoint, so one can be omitted from ``consumers`` and catch up later.
    ``start`` is 'first', 'latest' or a UTC timestamp.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    await_consumers(
        *(_start_consumer(job, consumer_name, start) for consumer_name in consumers)
    )
    return (
        _read_consumer_outputs(job.store)
        .fillna({"producercode": ""})
        .groupBy("consumer", "reporttype", "producercode")
        .agg(
            F.count("*").alias("written_rows"),
            F.count_distinct("quoteid").alias("quotes"),
            F.sum("currentrequestcharge").cast(MONEY).alias("charges"),
        )
    )


def stream_from_latest(
    spark: SparkSession,
    data_dir: str,
    start: str = "2024-01-01 00:00:00",
    consumers: Sequence[str] = ("events", "log", "fresh"),
    max_age_seconds: int = MAX_AGE_SECONDS,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Attach consumers to running streams, skipping the backlog, and return each record they wrote.

    The publisher, the log writer and the event consumer process records that arrived at or after ``start``:
    a UTC timestamp, 'latest' or 'first'. Each can run independently and keeps its original start position.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)

    def attach_consumer(consumer_name: str) -> Consumer:
        if consumer_name == "fresh":
            return start_fresh_consumer(job, start, max_age_seconds)
        return _start_consumer(job, consumer_name, start)

    await_consumers(*map(attach_consumer, consumers))
    fresh_events = read_consumed(job.store).where("fresh")
    return (
        _read_consumer_outputs(job.store)
        .selectExpr(
            "consumer",
            "batch_id AS source_id",
            "record_index",
            "arrived_at",
            *_SAVE_KEY,
        )
        .union(
            fresh_events.selectExpr(
                "'fresh'", "sequence_number", "0", "arrived_at", *_SAVE_KEY
            )
        )
    )


def stream_feed_to_lookups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish the change feed, count the published events, and return the counters with lookup hit counts.

    The counting consumer reads only the published events and has its own checkpoint. Lookups can use the
    output directory as their ``counters_dir`` at any time. Once both streams have terminated, the
    response to every lookup request is written to ``lookup_answers``.
    """
    store = TableStore(spark, output_dir)
    store.claim("stream_feed_to_lookups", LOOKUP_COUNTERS)
    counters = lookup_counters(store)
    job = StreamJob(spark, store.root, store.root, pace)
    with publish_feed(store, data_dir, pace):
        await_consumers(start_counting(job, counters, job.follow("producer_events")))

    final_counters = counters.table.read().drop("order_month")
    responses = store.replace(
        "lookup_answers",
        look_up_counters(
            ingest_table(store, data_dir, "ratio_lookups"), final_counters
        ),
    )
    hit_counts = (
        responses.where("found").groupBy("pk", "sk").agg(F.count("*").alias("lookups"))
    )
    return final_counters.join(hit_counts, ["pk", "sk"], "left").fillna({"lookups": 0})
