"""Incremental sessionization of published events by quote."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.functions.dates import day_number
from bindledger.functions.text import is_filled
from bindledger.operators.events import read_events
from bindledger.operators.intake import BILLING
from bindledger.operators.sessions import sessionize, time_bucket
from bindledger.session import run_concurrently
from bindledger.sources.current import (
    IncrementalTable,
    build_signed_deltas,
    make_sum_merge,
)
from bindledger.sources.workspace import stage
from bindledger.streaming.runner import TriggerConfig, StreamJob, await_consumers

# Key on every column except the count, so that retracting a session's events deletes its row.
_SESSION_COLUMNS = (
    "quoteid",
    "session_start",
    "session_end",
    "peak_drivers",
    "any_bound",
    "session_day",
)
_COUNT_COLUMNS = ("event_count",)


def join_sessions(sessions: DataFrame, gap_seconds: int) -> DataFrame:
    """Merge each quote's sessions that overlap or are at most ``gap_seconds`` apart.

    The number of sessions per quote is therefore bounded by the time range, regardless of event volume.
    """
    aggregations = [
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("event_count").alias("event_count"),
        F.max("peak_drivers").alias("peak_drivers"),
        F.max("any_bound").alias("any_bound"),
    ]
    buckets = sessions.groupBy(
        "quoteid", time_bucket("session_start", gap_seconds).alias("slot")
    )
    sessionized = sessionize(
        buckets.agg(*aggregations),
        ["quoteid"],
        "session_start",
        "session_end",
        gap_seconds,
    )
    merged = sessionized.groupBy("quoteid", "run").agg(*aggregations).drop("run")
    return merged.withColumn("session_day", day_number("session_start"))


def _to_single_event_sessions(events: DataFrame) -> DataFrame:
    """Convert each event that has a quote ID to a single-event session."""
    return (
        read_events(events)
        .where(is_filled("quoteid"))
        .select(
            "quoteid",
            F.col("arrived_at").alias("session_start"),
            F.col("arrived_at").alias("session_end"),
            F.lit(1).alias("event_count"),
            BILLING.integer("totalOrderedDrivers").alias("peak_drivers"),
            F.col("bound").alias("any_bound"),
        )
    )


def stream_quote_sessions(
    spark: SparkSession,
    data_dir: str,
    gap_seconds: int = 1_800,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Sessionize each quote's events and maintain the results in the ``sessions`` table.

    Each micro-batch merges its events with the same quotes' sessions in the state store. A late event
    can therefore merge two sessions, whereas ``session_window`` would have to drop it. The table is
    partitioned by session start day, and only partitions with changed sessions are rewritten.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_quote_sessions", "sessions")
    sum_deltas = make_sum_merge(_SESSION_COLUMNS, _COUNT_COLUMNS)
    session_table = IncrementalTable(
        job.store, "sessions", sum_deltas, "session_day", ["quoteid"]
    )
    state = job.keep_state(
        "quote_sessions", ["quoteid"], partial(join_sessions, gap_seconds=gap_seconds)
    )

    def update_sessions(event_sessions: DataFrame, batch_id: int) -> None:
        deltas = stage(state.merge(event_sessions), "sessions")
        before, after, save_state = state.revise(batch_id, deltas)
        if batch_id:
            deltas = stage(
                sum_deltas(
                    build_signed_deltas(before, after, _SESSION_COLUMNS, _COUNT_COLUMNS)
                ),
                "changed-sessions",
            )
        run_concurrently(spark, save_state, lambda: session_table.add(batch_id, deltas))

    await_consumers(
        job.for_each_batch(
            "sessions",
            job.follow("producer_events"),
            update_sessions,
            _to_single_event_sessions,
        )
    )
    return session_table.read().select(
        "quoteid",
        "session_start",
        "session_end",
        "event_count",
        "peak_drivers",
        "any_bound",
    )
