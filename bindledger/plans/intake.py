"""Jobs for quote save and get requests: intake, pricing, the ledger and the item table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.operators import payloads
from bindledger.operators.audit import unpack_audit_entries, build_rejected_save_entry
from bindledger.operators.intake import (
    BILLING,
    REQUEST_ORDER,
    GET_RESOURCE,
    ITEM_KEY,
    get_accepted_saves,
    has_item_key,
    validate_requests,
    validate_saves,
)
from bindledger.operators.items import resolve_get_requests, resolve_get_requests_as_of
from bindledger.operators.ledger import (
    LEDGER_INPUT_COLUMNS,
    SAVE_VALUE_COLUMNS,
    get_opening_totals,
    add_running_charges,
    price,
)
from bindledger.operators.relational import join_lookup
from bindledger.operators.routing import route_requests
from bindledger.plans.inputs import read_priced_saves, read_saves
from bindledger.session import run_concurrently
from bindledger.sources.state import BucketedState
from bindledger.sources.store import StepLog, TableStore
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.trail import AUDIT_TABLE, MonthlyTable
from bindledger.sources.workspace import stage
from bindledger.streaming.items import ITEM_CHANGES, QUOTE_ITEMS, ItemTable

REQUESTS_TABLE = MonthlyTable(
    "calls", ("request_id",), "received_at", ("destination",), in_place=True
)
UNKEYED_SAVES = MonthlyTable("unkeyed_saves", ("request_id",), "received_at")


def request_intake(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Correlate, route and validate every request, and return each request's outcome.

    Requests are written once, directly from the scan, to the partitions ``calls/destination=saves``, ``gets``,
    ``audit`` (rejected saves) and ``rejects``. Rejected saves are also appended to the audit trail.
    """
    store = TableStore(spark, output_dir)
    table_existed = store.has(REQUESTS_TABLE.name)
    requests = ingest_table(store, data_dir, "api_requests", in_ranges_of="received_at")
    routed = route_requests(REQUESTS_TABLE.lacking(store, requests))
    REQUESTS_TABLE.append(store, routed)
    output_projection = routed.select(
        "request_id", "route", "outcome", "correlation_id", "source", *ITEM_KEY
    )
    read_projection = routed.select(*output_projection.columns, "audit", "destination")
    if table_existed:
        candidates = REQUESTS_TABLE.stored_around(store, requests, read_projection)
        stored_requests = join_lookup(
            candidates, requests.select("request_id"), ["request_id"], "left_semi"
        )
    else:
        stored_requests = store.read(REQUESTS_TABLE.name, read_projection.schema)
    AUDIT_TABLE.append_new(
        store, unpack_audit_entries(stored_requests.where("destination = 'audit'"))
    )
    return stored_requests.select(output_projection.columns)


def flatten_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the seventeen stored fields from each save, keeping the raw body alongside them."""
    fields = payloads.stored_columns(BILLING)
    return (
        read_saves(spark, data_dir)
        .withColumns(fields)
        .selectExpr(
            "request_id", *fields, "body AS payload", "resource", "correlation_id"
        )
    )


def parse_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each save into typed columns, with nested drivers and violations."""
    fields = payloads.typed_columns(BILLING) | {"driver": payloads.drivers(BILLING)}
    return (
        read_saves(spark, data_dir)
        .withColumns(fields)
        .selectExpr("request_id", *fields)
    )


def request_failure_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit entry for every rejected save."""
    saves = validate_saves(read_table(spark, data_dir, "api_requests"))
    entries = unpack_audit_entries(
        saves.withColumn("audit", build_rejected_save_entry()), "request_id"
    )
    return entries.drop(*AUDIT_TABLE.identity)


def price_saves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each save's list price by state and report type, and compute its charge."""
    return read_priced_saves(spark, data_dir).select(
        "request_id",
        *ITEM_KEY,
        "basestate",
        "ordered_drivers",
        "priced",
        "costperreport",
        "currentrequestcharge",
        "chargeupdatedflag",
    )


def running_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger: each save's change type and the running charges for its quote and agency."""
    saves = (
        read_priced_saves(spark, data_dir)
        .where(has_item_key())
        .select(*LEDGER_INPUT_COLUMNS)
    )
    opening_totals = get_opening_totals(read_table(spark, data_dir, "quote_store"))
    return add_running_charges(stage(saves, "saves"), opening_totals).select(
        "request_id",
        *ITEM_KEY,
        "producercode",
        "order_month",
        "event_name",
        "currentrequestcharge",
        "totalcharge",
        "charge",
    )


def save_quotes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Price the accepted saves and upsert them into the stored quote items.

    The first run seeds ``quote_items`` from the stored items; later runs are incremental.
    ``item_changes`` records an INSERT or MODIFY for each save and is used for deduplication, so no save
    is charged twice. Saves with a null key are quarantined in ``unkeyed_saves``.
    """
    store = TableStore(spark, output_dir)
    store.claim("save_quotes", QUOTE_ITEMS)
    items = ItemTable(store, partial(BucketedState, store))
    initial_items = ingest_table(store, data_dir, "quote_store")

    def process_batch(saves: DataFrame, step: int) -> None:
        keyed_saves = saves.where(has_item_key())
        emit_changes = partial(ITEM_CHANGES.append_new, store)
        run_concurrently(
            spark,
            lambda: items.apply(step, keyed_saves, initial_items, emit_changes),
            lambda: UNKEYED_SAVES.append_new(store, saves.where(~has_item_key())),
        )

    step_log = StepLog(store, "save_quotes", process_batch)
    step_log.resume()
    new_requests = ITEM_CHANGES.lacking(
        store, ingest_table(store, data_dir, "api_requests")
    )
    priced_saves = price(
        get_accepted_saves(new_requests), read_table(spark, data_dir, "report_costs")
    )
    step_log.take(priced_saves.select(*LEDGER_INPUT_COLUMNS, *SAVE_VALUE_COLUMNS))
    return items.read().drop("last_saved_at")


def get_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve all get requests in bulk to the latest known state of their quote."""
    requests = read_table(spark, data_dir, "api_requests")
    get_requests = validate_requests(requests.where(F.col("resource") == GET_RESOURCE))
    items = read_table(spark, data_dir, "quote_store")
    return resolve_get_requests(
        get_requests.where("outcome = 'accepted'"), get_accepted_saves(requests), items
    )


def get_quotes_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct the point-in-time quote state for each get request, and count the subsequent saves."""
    requests = (
        validate_requests(read_table(spark, data_dir, "api_requests"))
        .where("outcome = 'accepted'")
        .select(
            *ITEM_KEY,
            *REQUEST_ORDER,
            "route",
            BILLING.text("policyNumber").alias("policynumber"),
        )
    )
    return resolve_get_requests_as_of(
        stage(requests, "calls"), read_table(spark, data_dir, "quote_store")
    )
