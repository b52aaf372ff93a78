"""Change feed consumers that publish events, write the order log and maintain the item replica."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bindledger.analytics.reliability import check_continuity, count_gaps
from bindledger.operators import changes
from bindledger.operators.audit import AUDIT_SUMMARY, unpack_audit_entries
from bindledger.operators.changes import EVENT_COLUMNS, KEYS, RECORD_ID
from bindledger.operators.events import changes_to_messages
from bindledger.operators.images import diff_images, flatten_images
from bindledger.session import run_concurrently
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.trail import (
    AUDIT_TABLE,
    EVENTS,
    MonthlyTable,
    append_log,
    read_log,
)
from bindledger.sources.workspace import stage

REJECTED_CHANGES = MonthlyTable("rejected_changes", RECORD_ID, "arrived_at")


def _read_records(store: TableStore, data_dir: str) -> DataFrame:
    return changes.triage(ingest_table(store, data_dir, "change_feed"))


def _quarantine_rejected(store: TableStore, records: DataFrame) -> None:
    rejected_records = records.where(changes.is_rejected())
    REJECTED_CHANGES.append_new(
        store,
        rejected_records.selectExpr(
            *RECORD_ID, "outcome AS reason", "raw_input", "arrived_at"
        ),
    )


def publish_records(store: TableStore, records: DataFrame) -> DataFrame:
    """Idempotently append the events and audit entries for triaged records.

    Events are shuffled only once, by the sort that also deduplicates redelivered batches. Returns the
    event messages before deduplication.
    """
    staged_records = stage(
        changes_to_messages(changes.build_publish_records(records)), "changes"
    )
    messages = staged_records.where("outcome = 'publish'").drop("outcome", "audit")
    run_concurrently(
        store.spark,
        lambda: EVENTS.append_new(store, messages),
        lambda: AUDIT_TABLE.append_new(
            store, unpack_audit_entries(staged_records).dropDuplicates(["entry_id"])
        ),
    )
    return messages


def land_records(store: TableStore, records: DataFrame) -> None:
    """Idempotently append valid triaged records to the order log and quarantine rejected ones."""
    staged_records = stage(
        changes.deduplicate_records(changes.build_landing_records(records)), "changes"
    )
    log_rows = staged_records.where("outcome = 'publish'").withColumn(
        "source_id", changes.format_record_id()
    )
    run_concurrently(
        store.spark,
        lambda: append_log(store, log_rows, "feed"),
        lambda: _quarantine_rejected(store, staged_records),
    )


def change_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Classify each change record as skipped, rejected or published.

    Rejected records are quarantined in ``rejected_changes`` with their raw input and rejection reason.
    """
    store = TableStore(spark, output_dir)
    outcomes = _read_records(store, data_dir).select(
        *RECORD_ID,
        "event_name",
        KEYS.text("PK").alias("pk"),
        KEYS.text("SK").alias("sk"),
        "outcome",
        changes.rejected_text().alias("raw_input"),
        "arrived_at",
    )
    outcomes = stage(changes.deduplicate_records(outcomes), "verdicts")
    _quarantine_rejected(store, outcomes)
    return outcomes.drop("raw_input", "arrived_at")


def change_publish(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every valid change as an enriched JSON event.

    New events are appended to ``events`` as key-value messages, grouped by day and in feed order per
    producer. Any consumer of ``producer_events`` can use the output directory as its data directory.
    New quotes and rejected changes are appended to the audit trail.
    """
    store = TableStore(spark, output_dir)
    table_existed = store.has(EVENTS.name)
    messages = publish_records(store, _read_records(store, data_dir))
    if table_existed:
        stored_events = EVENTS.stored_around(store, messages, messages).join(
            messages, list(RECORD_ID), "left_semi"
        )
    else:
        stored_events = store.read(EVENTS.name, messages.schema)
    return stored_events.withColumnsRenamed(
        {"key": "partition_key", "value": "event_json"}
    ).select(*EVENT_COLUMNS)


def publish_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write publish audit entries: a success for each new quote and a failure for each rejected change."""
    store = TableStore(spark, output_dir)
    records = _read_records(store, data_dir).withColumn(
        "audit", changes.build_audit_entry()
    )
    entries = stage(
        changes.deduplicate_records(unpack_audit_entries(records, *RECORD_ID)),
        "entries",
    )
    AUDIT_TABLE.append_new(store, entries.drop(*RECORD_ID))
    return entries.select(*RECORD_ID, *AUDIT_SUMMARY)


def land_order_log(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    arrived_from: str | None = None,
    arrived_before: str | None = None,
) -> DataFrame:
    """Append valid changes to the order log as typed rows and return all rows ingested from the feed.

    Rows are keyed by batch ID and record index, so redelivered batches and reruns add no duplicates. The
    optional UTC bounds ``arrived_from`` and ``arrived_before`` let a daily run avoid parsing the whole feed.
    """
    store = TableStore(spark, output_dir)
    feed = ingest_table(store, data_dir, "change_feed")
    if arrived_from:
        feed = feed.where(
            F.col("arrived_at") >= F.lit(arrived_from).cast("timestamp_ntz")
        )
    if arrived_before:
        feed = feed.where(
            F.col("arrived_at") < F.lit(arrived_before).cast("timestamp_ntz")
        )
    land_records(store, changes.triage(feed))
    return read_log(store, "feed").drop("source_id")


def apply_change_feed(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the feed's inserts, updates and deletes to a replica of the quote items."""
    store = TableStore(spark, output_dir)
    records = stage(
        changes.item_changes(ingest_table(store, data_dir, "change_feed")), "changes"
    )
    malformed_batches = records.where("bad_batch IS NOT NULL").selectExpr(
        *RECORD_ID, "'bad_batch' AS outcome", "bad_batch AS raw_input", "arrived_at"
    )
    _quarantine_rejected(store, changes.deduplicate_records(malformed_batches))
    merged_items = changes.apply_changes(
        ingest_table(store, data_dir, "quote_store"), records
    )
    return store.replace("item_copy", merged_items)


def decode_change_images(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every new image into one decoded value per leaf, including unknown attributes."""
    # Deduplicate batches before flattening, since the leaf rows are larger than their source batch.
    feed = read_table(spark, data_dir, "change_feed").distinct()
    return flatten_images(changes.explode_batches(feed))


def change_field_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fields changed by each update, with their old and new values."""
    records = changes.explode_batches(read_table(spark, data_dir, "change_feed"))
    return diff_images(records).distinct()


def change_feed_gaps(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count change feed gaps per day by checking each record against its item's previous record.

    An item's first record is checked against the stored items. Records that fail the continuity check
    are written to ``feed_gaps``, each with its predecessor.
    """
    records = changes.explode_batches(read_table(spark, data_dir, "change_feed"))
    checked_records = stage(
        check_continuity(records, read_table(spark, data_dir, "quote_store")), "checked"
    )
    TableStore(spark, output_dir).replace(
        "feed_gaps", checked_records.where("gap IS NOT NULL")
    )
    return count_gaps(checked_records)
