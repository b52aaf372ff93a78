"""A consumer of published events that may lag behind, and drops events older than a maximum age."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.functions.dates import seconds_between, utc_time
from bindledger.operators.changes import RECORD_ID
from bindledger.operators.counters import last_states
from bindledger.operators.events import has_quote_key, read_events
from bindledger.operators.intake import ITEM_KEY
from bindledger.session import run_concurrently
from bindledger.sources.schemas import EVENT_OFFSET, to_ddl
from bindledger.sources.store import TableStore
from bindledger.sources.tables import TableSource
from bindledger.sources.trail import MonthlyTable
from bindledger.sources.workspace import stage, staging_scope
from bindledger.streaming.changes import publish_feed, read_published
from bindledger.streaming.events import LOOKUP_COUNTERS, lookup_counters, start_counting
from bindledger.streaming.runner import (
    Consumer,
    TriggerConfig,
    StreamJob,
    await_consumers,
)

EVENT_READS = MonthlyTable(
    "event_reads", tuple(EVENT_OFFSET), "arrived_at", ("outcome",)
)
CONSUMER_RUNS = "consumer_runs"

# Events deferred because their arrival time was later than the consumer's clock when they were read.
_HELD_EVENTS = MonthlyTable("state/held_events", tuple(EVENT_OFFSET), "arrived_at")
_EVENT_COLUMNS = {
    **EVENT_OFFSET,
    "arrived_at": "timestamp_ntz",
    **dict.fromkeys((*ITEM_KEY, "producercode"), "string"),
    "order_month": "int",
    "bound": "boolean",
}
# The last two are partition columns.
_READ_COLUMNS = {
    **_EVENT_COLUMNS,
    "read_at": "timestamp_ntz",
    "run_id": "bigint",
    "outcome": "string",
    "month": "int",
}

logger = logging.getLogger(__name__)


class _ConsumerRun:
    """A single consumer run. Replays never replace an event's first record in ``event_reads``."""

    def __init__(
        self, store: TableStore, clock: str | None, max_age_seconds: int
    ) -> None:
        self._store = store
        self._clock = clock
        self._max_age_seconds = max_age_seconds
        self._run_id = time.time_ns() // 1000

    def _enter(self, events: DataFrame) -> None:
        is_expired = seconds_between("arrived_at", "read_at") > self._max_age_seconds
        outcome_cols = {
            "run_id": F.lit(self._run_id),
            "outcome": F.when(is_expired, "expired").otherwise("consumed"),
        }
        EVENT_READS.append_new(
            self._store, events.where("arrived_at <= read_at").withColumns(outcome_cols)
        )

    def _release_held(self) -> None:
        held_events = self._store.read(_HELD_EVENTS.name, to_ddl(_EVENT_COLUMNS))
        if not held_events.isEmpty():
            # Stage first so that the current time is evaluated only once.
            due_events = held_events.withColumn("read_at", utc_time(self._clock)).where(
                "arrived_at <= read_at"
            )
            with staging_scope(self._store.spark):
                self._enter(stage(due_events, "due"))

    def _read(self, batch: DataFrame, batch_id: int) -> None:
        events = stage(batch.select(*_EVENT_COLUMNS, "read_at"), "events")
        future_events = events.where("arrived_at > read_at").drop("read_at")
        run_concurrently(
            self._store.spark,
            lambda: self._enter(events),
            lambda: _HELD_EVENTS.append_new(self._store, future_events),
        )
        if not self._clock:
            self._release_held()

    def _job(self, pace: TriggerConfig) -> StreamJob:
        return StreamJob(self._store.spark, self._store.root, self._store.root, pace)

    def _start_reading(self, pace: TriggerConfig) -> Consumer:
        job = self._job(pace)
        events = job.follow("producer_events").withColumn(
            "read_at", utc_time(self._clock)
        )
        return job.for_each_batch(EVENT_READS.name, events, self._read, read_events)

    def _start_counting(self, pace: TriggerConfig) -> Consumer:
        job = self._job(pace)
        source = TableSource(
            self._store.root,
            EVENT_READS.name,
            "parquet",
            _READ_COLUMNS,
            list(_READ_COLUMNS),
        )
        return start_counting(
            job,
            lookup_counters(job.store),
            _filter_countable_reads(job.follow_source(source)),
        )

    def _report(self) -> None:
        reads = _load_event_reads(self._store).where(F.col("run_id") == self._run_id)
        consumed_count, expired_count = reads.selectExpr(
            "count_if(outcome = 'consumed')", "count_if(outcome = 'expired')"
        ).first()
        logger.info(
            "%d events were consumed, and %d were too old when read.",
            consumed_count,
            expired_count,
        )
        metrics = {
            "run_id": self._run_id,
            "consumed": consumed_count,
            "too_old": expired_count,
        }
        metric_cols = {
            name: F.lit(value).cast("long") for name, value in metrics.items()
        }
        metrics_df = self._store.spark.range(0, 1, 1, 1).withColumns(
            metric_cols | {"clock": utc_time(self._clock)}
        )
        self._store.append(CONSUMER_RUNS, metrics_df.drop("id"))

    def consume(self, pace: TriggerConfig) -> None:
        """Read and count the available events, and keep running if ``pace`` has a trigger interval."""
        self._release_held()
        await_consumers(self._start_reading(pace.until_caught_up()))
        await_consumers(
            *[self._start_reading(pace)] if pace.every else [],
            self._start_counting(pace),
        )
        self._report()


def _load_event_reads(store: TableStore) -> DataFrame:
    return store.read(EVENT_READS.name, to_ddl(_READ_COLUMNS))


def _filter_countable_reads(reads: DataFrame) -> DataFrame:
    return reads.where((F.col("outcome") == "consumed") & has_quote_key())


def catch_up(
    store: TableStore,
    clock: str | None,
    max_age_seconds: int,
    pace: TriggerConfig = TriggerConfig(),
) -> None:
    """Run the consumer once over the events in a publisher's output directory, resuming from its checkpoint.

    ``clock`` is a UTC timestamp, or None to use each micro-batch's processing time. Every event that has
    arrived by then is recorded in ``event_reads`` as 'consumed' or 'expired'. Consumed events update the
    lookup counters, and a row is appended to ``consumer_runs`` with the expired count in ``too_old``.
    """
    store.claim("stream_consumer_catch_up", LOOKUP_COUNTERS)
    _ConsumerRun(store, clock, max_age_seconds).consume(pace)


def stream_consumer_catch_up(
    spark: SparkSession,
    data_dir: str,
    clocks: Sequence[str] = ("2023-12-01", "2024-02-01", "2024-03-15"),
    max_age_seconds: int = 2_592_000,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Publish the change feed, run a catch-up consumer on it, and return each event's outcome.

    The consumer runs once per UTC timestamp in ``clocks``, or at the current time if there are none. An
    event is 'waiting' until it is read, then 'expired' if it exceeds the maximum age and 'consumed' otherwise.
    ``is_current`` flags the latest consumed event for each quote and report type.
    """
    store = TableStore(spark, output_dir)
    store.claim("stream_consumer_catch_up", LOOKUP_COUNTERS)
    *earlier_clocks, last_clock = clocks or [None]
    with publish_feed(store, data_dir, pace):
        for clock in earlier_clocks:
            catch_up(store, clock, max_age_seconds, pace.until_caught_up())
        catch_up(store, last_clock, max_age_seconds, pace)

    reads = _load_event_reads(store).where("request_id = ''")
    latest_reads = last_states(_filter_countable_reads(reads)).selectExpr(
        *EVENT_OFFSET, "true AS is_current"
    )
    outcomes = reads.join(latest_reads, list(EVENT_OFFSET), "left").selectExpr(
        "sequence_number AS batch_id",
        "record_index",
        "read_at",
        "outcome",
        "is_current",
    )
    return (
        read_published(store)
        .join(outcomes, list(RECORD_ID), "left")
        .selectExpr(
            *RECORD_ID,
            "key AS partition_key",
            *ITEM_KEY,
            "arrived_at",
            "read_at",
            "nvl(outcome, 'waiting') AS outcome",
            "is_current IS NOT NULL AS is_current",
        )
    )
