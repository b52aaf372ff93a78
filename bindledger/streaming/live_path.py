"""End-to-end streaming pipeline from API requests to items, change records, events, log rows and counters."""

from __future__ import annotations

from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.functions.dates import day_number
from bindledger.operators import payloads
from bindledger.operators.audit import (
    unpack_audit_entries,
    create_request_audit_builder,
    raw_request_json,
    build_rejected_save_entry,
)
from bindledger.operators.counters import COUNT_COLUMNS, as_counts, with_bind_ratio
from bindledger.operators.events import (
    requests_to_messages,
    event_json,
    log_row,
    has_quote_key,
)
from bindledger.operators.intake import (
    BILLING,
    BODY,
    REQUEST_ORDER,
    ITEM_KEY,
    validate_saves,
)
from bindledger.operators.ledger import (
    AGENCY_MONTH_KEY,
    LEDGER_INPUT_COLUMNS,
    SAVE_VALUE_COLUMNS,
    price,
)
from bindledger.operators.relational import join_lookup, with_parsed_json
from bindledger.session import run_concurrently
from bindledger.sources.schemas import EVENT_OFFSET
from bindledger.sources.state import StateUpdate
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.trail import AUDIT_TABLE, EVENTS, append_log
from bindledger.sources.workspace import stage
from bindledger.streaming.items import ITEM_CHANGES, QUOTE_ITEMS, ItemTable
from bindledger.streaming.runner import TriggerConfig, StreamJob, await_consumers
from bindledger.streaming.totals import TotalsTable

_PUBLISH_TRACKING_COLUMNS = ("last_published", "last_unpublished_at")
# Requests have no feed offset, so their events are ordered by timestamp and then by request ID.
_CALL_EVENTS = replace(EVENTS, sort_by=("key", "arrived_at", *EVENT_OFFSET))


def _classify_saves(saves: DataFrame) -> DataFrame:
    """Add ``stored`` and ``published`` flags to each priced save, with an audit entry if either check fails."""

    def build_failure_entry(origin: str, reason: Column) -> Column:
        return create_request_audit_builder(origin).failure(
            BILLING, reason, F.col("body"), raw_request_json()
        )

    publish_error = F.when(~BILLING.has("producerCode"), "bad_payload").when(
        payloads.has_bad_order_date(BILLING), "bad_date"
    )
    audit_entry = (
        F.when(F.col("outcome") != "accepted", build_rejected_save_entry())
        .when(~has_quote_key(), build_failure_entry("intake", F.lit("empty_key")))
        .when(publish_error.isNotNull(), build_failure_entry("publish", publish_error))
    )
    counter_fields = F.struct(
        *REQUEST_ORDER,
        "producercode",
        "order_month",
        payloads.is_bound(BILLING).alias("bound"),
    )
    return saves.select(
        *LEDGER_INPUT_COLUMNS,
        *SAVE_VALUE_COLUMNS,
        F.when(publish_error.isNull(), counter_fields).alias("last_published"),
        F.when(publish_error.isNotNull(), F.col("received_at")).alias(
            "last_unpublished_at"
        ),
        has_quote_key().alias("stored"),
        publish_error.isNull().alias("published"),
        audit_entry.alias("audit"),
    )


def _to_counter_contributions(totals: DataFrame, unpublished: DataFrame) -> DataFrame:
    """Return each item's counter contributions as of its last published save, excluding later charges."""
    items = totals.where("last_published IS NOT NULL").selectExpr(
        "pk AS quoteid",
        "sk AS reporttype",
        "last_published.*",
        "last_unpublished_at",
        "totalcharge",
    )
    # Filter before the join so that only the few items that may have later charges are shuffled.
    candidate_items = items.where(
        "last_unpublished_at >= received_at OR received_at IS NULL"
    )
    charges = unpublished.select(
        *ITEM_KEY, F.struct(*REQUEST_ORDER).alias("position"), "currentrequestcharge"
    )
    matched_charges = join_lookup(
        charges, as_counts(candidate_items), ITEM_KEY, "inner"
    )
    later_charges = matched_charges.where(F.col("position") > F.struct(*REQUEST_ORDER))
    credits = later_charges.selectExpr(
        *AGENCY_MONTH_KEY, "0L", "0L", "-currentrequestcharge"
    )
    return (
        as_counts(items)
        .select(*AGENCY_MONTH_KEY, *COUNT_COLUMNS, "totalcharge")
        .union(credits)
    )


class LivePipeline:
    """Run each micro-batch of classified saves through every pipeline stage. Replays are idempotent.

    Events and log rows carry the running charges as of write time. Items and counters are also
    updated for late-arriving saves.
    """

    def __init__(self, job: StreamJob, initial_items: DataFrame) -> None:
        self._store = job.store
        self._opening_items = initial_items
        self._items = ItemTable(job.store, job.keep_state, _PUBLISH_TRACKING_COLUMNS)
        measures = [*COUNT_COLUMNS, "totalcharge"]
        self.counters = TotalsTable(
            job.store,
            "counters",
            AGENCY_MONTH_KEY,
            measures,
            "order_month",
            finish=with_bind_ratio,
        )

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        requests = stage(batch, "calls")
        saves = requests.where("stored").drop("stored", "audit")
        publish = partial(self._publish, unpack_audit_entries(requests))
        self._items.apply(
            batch_id,
            saves,
            self._opening_items,
            publish,
            partial(self._count, batch_id, saves),
        )

    def _unpublished_before(
        self, batch_id: int, totals: StateUpdate, columns: DataFrame
    ) -> DataFrame:
        """Read unpublished saves from previous batches, starting at the first day that can affect the counters."""
        published_at = F.col("last_published.received_at")
        candidate_items = totals.before.union(totals.after).where(
            F.col("last_unpublished_at") >= published_at
        )
        start_day = (
            candidate_items.agg(day_number(F.min(published_at))).first()[0]
            if batch_id
            else None
        )
        if start_day is None:
            return columns.limit(0)
        schema = columns.selectExpr(
            "*", "true AS published", "0L AS batch", "0 AS day", "0 AS month"
        ).schema
        predicate = f"month >= {start_day // 100} AND day >= {start_day} AND batch < {batch_id} AND NOT published"
        return (
            self._store.read(ITEM_CHANGES.name, schema)
            .where(predicate)
            .select(columns.columns)
        )

    def _count(self, batch_id: int, saves: DataFrame, totals: StateUpdate) -> None:
        new_unpublished = saves.where("NOT published").select(
            *ITEM_KEY, *REQUEST_ORDER, "currentrequestcharge"
        )
        prior_unpublished = self._unpublished_before(batch_id, totals, new_unpublished)
        self.counters.update(
            batch_id,
            _to_counter_contributions(totals.before, prior_unpublished),
            _to_counter_contributions(
                totals.after, prior_unpublished.union(new_unpublished)
            ),
        )

    def _publish(self, failures: DataFrame, all_changes: DataFrame) -> None:
        published_changes = all_changes.where("published")
        events = with_parsed_json(
            published_changes, "payload", verbatim_numbers=False
        ).select(
            F.col("producercode").alias("partition_key"),
            event_json(BODY).alias("event_json"),
            F.col("received_at").alias("arrived_at"),
            "request_id",
        )
        log_rows = with_parsed_json(published_changes, "payload").select(
            *log_row(BILLING, "received_at"), F.col("request_id").alias("source_id")
        )
        successes = unpack_audit_entries(
            published_changes.where("event_name = 'INSERT'")
            .withColumnRenamed("correlationid", "correlation_id")
            .withColumn(
                "audit",
                create_request_audit_builder("publish").success(F.col("quoteid")),
            )
        )
        store = self._store
        run_concurrently(
            store.spark,
            lambda: ITEM_CHANGES.append_new(store, all_changes),
            lambda: append_log(store, log_rows, "call"),
            lambda: AUDIT_TABLE.append_new(store, failures.union(successes)),
            lambda: _CALL_EVENTS.append_new(
                store, stage(requests_to_messages(events), "events")
            ),
        )


def stream_requests_to_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: TriggerConfig = TriggerConfig(),
) -> DataFrame:
    """Run the end-to-end streaming pipeline and return the agency counters.

    A quote is counted as of its last published save. A save is stored but not published if it has no
    producer code or has an invalid first order date.
    """
    job = StreamJob(spark, data_dir, output_dir, pace)
    job.store.claim("stream_requests_to_counters", QUOTE_ITEMS, "counters")
    pipeline = LivePipeline(job, ingest_table(job.store, data_dir, "quote_store"))
    costs = read_table(spark, data_dir, "report_costs")

    def parse_saves(requests: DataFrame) -> DataFrame:
        return _classify_saves(price(validate_saves(requests), costs))

    await_consumers(
        job.for_each_batch(
            "live_path", job.follow("api_requests"), pipeline, parse_saves
        )
    )
    return pipeline.counters.table.read().select(
        *AGENCY_MONTH_KEY, *COUNT_COLUMNS, "bindratio", "totalcharge"
    )
