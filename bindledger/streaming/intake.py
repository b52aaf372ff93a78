"""Streaming jobs that consume API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.functions.dates import month_number
from bindledger.operators.intake import (
    get_accepted_saves,
    has_item_key,
    validate_requests,
)
from bindledger.operators.ledger import LEDGER_INPUT_COLUMNS, SAVE_VALUE_COLUMNS, price
from bindledger.operators.routing import route_requests
from bindledger.sources.current import IncrementalTable
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.workspace import stage
from bindledger.streaming.items import QUOTE_ITEMS, ItemTable
from bindledger.streaming.runner import TriggerConfig, StreamJob, await_consumers

ALARM_MIN_REJECTED = 3
ALARM_RATE_DENOMINATOR = 5


def stream_request_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Validate and route the request stream, and return each request's destination.

    The four destinations are partitions of the ``calls`` table, so each micro-batch commits to them atomically.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    routed = route_requests(job.follow("api_requests"))
    await_consumers(job.to_table("calls", routed, ["destination"]))
    return job.store.read("calls", routed.schema).selectExpr(
        "request_id",
        "destination",
        "outcome",
        "correlation_id",
        "coalesce(audit.quoteid, quoteid) AS quoteid",
        "audit.pk AS audit_pk",
        "audit.sk AS audit_sk",
    )


def stream_save_quotes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Upsert the stream of save requests into the ``quote_items`` table.

    A late-arriving save adds its charge but never overwrites newer state.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_save_quotes", QUOTE_ITEMS)
    item_table = ItemTable(job.store, job.keep_state)
    initial_items = ingest_table(job.store, data_dir, "quote_store")
    costs = read_table(spark, data_dir, "report_costs")

    def parse_saves(requests: DataFrame) -> DataFrame:
        return (
            price(get_accepted_saves(requests), costs)
            .where(has_item_key())
            .select(*LEDGER_INPUT_COLUMNS, *SAVE_VALUE_COLUMNS)
        )

    def upsert_items(saves: DataFrame, batch_id: int) -> None:
        item_table.apply(batch_id, stage(saves, "saves"), initial_items)

    await_consumers(
        job.for_each_batch(
            "items", job.follow("api_requests"), upsert_items, parse_saves
        )
    )
    return item_table.read().select(
        "pk", "sk", "saves", "correlationid", "last_saved_at", "totalcharge"
    )


def _get_latest_rates(versions: DataFrame) -> DataFrame:
    """Return the latest failure rate and alarm flag for each window and route.

    A window's counts never decrease, so the maximum is also the latest value.
    """
    latest_counts = (F.max(name).alias(name) for name in ("calls", "rejected"))
    request_count = F.col("calls")
    rejected_count = F.col("rejected")
    alarm = (rejected_count >= ALARM_MIN_REJECTED) & (
        rejected_count * ALARM_RATE_DENOMINATOR >= request_count
    )
    windows = versions.groupBy("window_start", "route", "window_month").agg(
        *latest_counts
    )
    return windows.withColumns(
        {"failure_rate": rejected_count / request_count, "alarm": alarm}
    )


def stream_failure_rates(
    spark: SparkSession,
    data_dir: str,
    window: str = "60 minutes",
    slide: str = "15 minutes",
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Maintain the request rejection rate per route and sliding window in the ``failure_windows`` table.

    Late requests are counted in their event-time windows. State holds one row per window and route,
    regardless of request volume.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_failure_rates", "failure_windows")
    window_table = IncrementalTable(
        job.store, "failure_windows", _get_latest_rates, "window_month"
    )
    counts = (
        validate_requests(job.follow("api_requests"), verbatim_numbers=False)
        .fillna({"route": "other"})
        .groupBy(F.window("received_at", window, slide), "route")
        .agg(
            F.count("*").alias("calls"),
            F.expr("count_if(outcome != 'accepted') AS rejected"),
        )
        .selectExpr("window.start AS window_start", "route", "calls", "rejected")
        .withColumn("window_month", month_number("window_start"))
    )

    def upsert_windows(updated_windows: DataFrame, batch_id: int) -> None:
        window_table.add(batch_id, stage(updated_windows, "windows"))

    await_consumers(job.for_each_batch("failure_rates", counts, upsert_windows))
    return window_table.read().drop("window_month")
