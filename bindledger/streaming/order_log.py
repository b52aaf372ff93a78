"""Streaming jobs that consume the order log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.analytics.reliability import match_within_tolerance
from bindledger.functions.dates import (
    day_number,
    month_start,
    order_month_of,
    parse_audit_time,
)
from bindledger.functions.text import is_filled
from bindledger.operators.bills import BILL_KEY, DEFAULT_THRESHOLD
from bindledger.operators.cycles import (
    is_ingested_by,
    is_ingested_early,
    with_close_month,
    with_order_month,
)
from bindledger.operators.quotes import (
    QUOTE_STATE_COLUMNS,
    fill_billing_defaults,
    aggregate_quotes,
)
from bindledger.operators.reports import build_producer_report
from bindledger.operators.sessions import time_bucket
from bindledger.session import run_concurrently
from bindledger.sources.current import IncrementalTable
from bindledger.sources.folders import log_type_partition
from bindledger.sources.reports import (
    CYCLE_PARTITION_KEYS,
    CyclePartition,
    ReportStore,
    in_cycle_partitions,
)
from bindledger.sources.store import TableStore, isin_numbers
from bindledger.sources.workspace import stage
from bindledger.streaming.runner import TriggerConfig, StreamJob, await_consumers
from bindledger.streaming.tables import HistoryTable, prefilter_by_batch_keys

_QUOTE_COLUMNS = (
    *CYCLE_PARTITION_KEYS,
    "quoteid",
    "currenttimestamp",
    *QUOTE_STATE_COLUMNS,
    "totalordereddrivers",
    "last_day",
)
_MIN_PERIOD_SECONDS = 3_600
_PERIODS_PER_PARTITION = 7 * 24


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match result for each publish. This is exact because the log is append-only."""
    return matches.groupBy("pk", "sk", "correlationid", "audited_at", "audit_day").agg(
        F.max("log_rows").alias("log_rows"),
        F.min("first_ingestion").alias("first_ingestion"),
    )


def _read_nearby_occurrences(
    history: HistoryTable, batch_id: int, rows: DataFrame
) -> DataFrame:
    """Read previous occurrences of the correlation IDs in ``rows`` from the same and adjacent periods."""
    # Safe to collect: there is at most one period per calendar hour.
    periods = {
        row.period + offset
        for row in rows.select("period").distinct().collect()
        for offset in (-1, 0, 1)
    }
    candidates = history.before(
        batch_id, rows, {period // _PERIODS_PER_PARTITION for period in periods}
    )
    return prefilter_by_batch_keys(
        candidates.where(isin_numbers("period", periods)), rows, ["correlationid"]
    )


def stream_audit_match(
    spark: SparkSession,
    data_dir: str,
    tolerance_seconds: int = 300,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Match each successful publish in the audit log to order log rows within ``tolerance_seconds``.

    Either side may arrive first. Each micro-batch recomputes matches only for its own correlation IDs
    and reads history only for the hours around its rows. The ``audit_matches`` table has one row per
    publish and is partitioned by ``audit_day``.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_audit_match", "audit_matches")
    history = HistoryTable(job.store, "state/sightings", "folder")
    match_table = IncrementalTable(
        job.store, "audit_matches", _select_best_matches, "audit_day", ["pk", "sk"]
    )
    publishes = (
        job.follow("audit_log")
        .where("status = 'Success'")
        .select("correlationid", parse_audit_time("sk").alias("at"), "pk", "sk")
    )
    log_rows = (
        job.follow("order_log")
        .where(is_filled("correlationid"))
        .selectExpr("correlationid", "currenttimestamp AS at", "ingestion_yyyymmdd")
    )
    period = time_bucket("at", max(_MIN_PERIOD_SECONDS, 2 * tolerance_seconds))
    period_columns = {
        "period": period,
        "folder": F.floor(period / _PERIODS_PER_PARTITION),
    }
    occurrences = (
        publishes.unionByName(log_rows, True)
        .where("at IS NOT NULL")
        .withColumns(period_columns)
    )

    def match_batch(batch: DataFrame, batch_id: int) -> None:
        candidates = new_rows = stage(batch, "sightings")
        if batch_id:
            candidates = stage(
                new_rows.unionByName(
                    _read_nearby_occurrences(history, batch_id, new_rows)
                ),
                "nearby",
            )
        matches = match_within_tolerance(
            candidates.where("pk IS NOT NULL"),
            candidates.where("pk IS NULL"),
            tolerance_seconds,
        )
        matches = stage(
            matches.withColumn("audit_day", day_number("audited_at")), "matches"
        )
        run_concurrently(
            spark,
            lambda: history.add(batch_id, new_rows),
            lambda: match_table.add(batch_id, matches),
        )

    await_consumers(job.for_each_batch("audit_matches", occurrences, match_batch))
    return match_table.read().drop("audit_day")


def _merge_quotes(rows: DataFrame) -> DataFrame:
    return aggregate_quotes(
        rows, CYCLE_PARTITION_KEYS, last_day=F.max("last_day")
    ).select(*_QUOTE_COLUMNS)


def _get_last_day_per_cycle(rows: DataFrame) -> DataFrame:
    """Return the latest ingestion day per report partition. Each month has at most three partitions."""
    return (
        rows.withColumn("log_type", log_type_partition())
        .groupBy(*CYCLE_PARTITION_KEYS)
        .agg(F.max("last_day").alias("last_day"))
    )


def _advance_watermarks(
    store: TableStore, batch_id: int, batch_watermarks: DataFrame
) -> DataFrame:
    """Persist the latest ingestion day per cycle and return the watermarks from before this batch.

    Even and odd batches write to separate tables, so a replay reads the previous batch's watermarks unchanged.
    """
    previous_watermarks = store.read(
        f"state/cycle_progress/{(batch_id - 1) % 2}", batch_watermarks.schema
    )
    store.replace(
        f"state/cycle_progress/{batch_id % 2}",
        _get_last_day_per_cycle(previous_watermarks.union(batch_watermarks)),
    )
    return previous_watermarks


def _find_due_cycles(
    earlier: DataFrame, batch_watermarks: DataFrame
) -> list[CyclePartition]:
    """Return cycles that this batch closed or updated after their close. Both inputs have one row per cycle."""
    close_day = day_number(F.last_day(month_start("ingestion_yyyymm"))).alias(
        "close_day"
    )
    watermarks = earlier.withColumn("is_new", F.lit(False)).union(
        batch_watermarks.withColumn("is_new", F.lit(True))
    )
    cycles = watermarks.select("*", close_day).collect()
    current_watermark = max((cycle.last_day for cycle in cycles), default=0)
    previous_watermark = max(
        (cycle.last_day for cycle in cycles if not cycle.is_new), default=0
    )
    closed_cycles = [
        cycle
        for cycle in cycles
        if cycle.close_day is not None and cycle.close_day < current_watermark
    ]
    return [
        CyclePartition(*cycle[:2])
        for cycle in closed_cycles
        if cycle.is_new or cycle.close_day >= previous_watermark
    ]


def stream_cycle_close(
    spark: SparkSession,
    data_dir: str,
    threshold: int = DEFAULT_THRESHOLD,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Write each cycle's producer report once the watermark passes its close date, and return the bills.

    A row that arrives after its cycle was billed causes only that cycle's report to be rewritten.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    reports = ReportStore(spark, job.store.root)
    history = HistoryTable(job.store, "state/cycle_quotes", "ingestion_yyyymm")
    # Rows outside their cycle only advance the watermark, so they are grouped under a null month and quote ID.
    in_cycle = ~is_ingested_early() & is_ingested_by()
    log_rows = (
        with_close_month(
            with_order_month(fill_billing_defaults(job.follow("order_log")))
        )
        .withColumns(
            {
                name: F.when(in_cycle, F.col(name))
                for name in ("ingestion_yyyymm", "quoteid")
            }
        )
        .withColumnRenamed("ingestion_yyyymmdd", "last_day")
    )

    def close_cycles(batch: DataFrame, batch_id: int) -> None:
        quotes = stage(_merge_quotes(batch), "quotes")
        batch_watermarks = _get_last_day_per_cycle(quotes)
        due_cycles, _ = run_concurrently(
            spark,
            lambda: _find_due_cycles(
                _advance_watermarks(job.store, batch_id, batch_watermarks),
                batch_watermarks,
            ),
            lambda: history.add(batch_id, quotes.where("ingestion_yyyymm IS NOT NULL")),
        )
        if due_cycles:
            previous_quotes = history.before(
                batch_id, quotes, {month for _, month in due_cycles}
            )
            due_quotes = quotes.unionByName(previous_quotes).where(
                in_cycle_partitions(due_cycles)
            )
            reports.write_producers(
                build_producer_report(
                    aggregate_quotes(due_quotes, CYCLE_PARTITION_KEYS), threshold
                )
            )

    await_consumers(
        job.for_each_batch(
            "cycle_close", log_rows.select(*_QUOTE_COLUMNS), close_cycles
        )
    )
    cycle_columns = {
        "order_month": order_month_of("ingestion_yyyymm"),
        "close_date": F.last_day(month_start("ingestion_yyyymm")),
    }
    bills = reports.read_producers().withColumns(cycle_columns)
    return bills.select(
        *BILL_KEY, "close_date", "quotes", "binds", "ratio", "totalamount"
    )
