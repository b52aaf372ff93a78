"""Jobs that build the audit trail and monitor service health from audit entries and API requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bindledger.analytics import reliability
from bindledger.analytics.drift import profile_field_usage
from bindledger.operators import changes
from bindledger.operators.audit import (
    AUDIT_SUMMARY,
    unpack_audit_entries,
    build_rejected_save_entry,
    normalize_audit_log,
)
from bindledger.operators.intake import validate_saves
from bindledger.plans.inputs import read_priced_saves
from bindledger.sources.store import TableStore
from bindledger.sources.tables import read_table, ingest_table
from bindledger.sources.trail import AUDIT_TABLE
from bindledger.sources.workspace import stage


def audit_append(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append stored audit rows, intake failures and publish outcomes to a single audit table.

    Entries that share a key are all retained, and reruns are idempotent.
    """
    store = TableStore(spark, output_dir)
    saves_df = validate_saves(ingest_table(store, data_dir, "api_requests")).withColumn(
        "audit", build_rejected_save_entry()
    )
    changes_df = changes.triage(
        ingest_table(store, data_dir, "change_feed")
    ).withColumn("audit", changes.build_audit_entry())
    parsed_df = stage(
        unpack_audit_entries(saves_df).unionByName(
            unpack_audit_entries(changes_df).dropDuplicates(["entry_id"])
        ),
        "entries",
    )
    entries_df = normalize_audit_log(
        ingest_table(store, data_dir, "audit_log")
    ).unionByName(parsed_df)
    AUDIT_TABLE.append_new(store, entries_df)
    return store.read(
        AUDIT_TABLE.name, entries_df.select("origin", *AUDIT_SUMMARY).schema
    )


def retried_saves(
    spark: SparkSession, data_dir: str, within_seconds: int = 900
) -> DataFrame:
    """Detect saves retried by clients and report the extra charge from each retry."""
    return reliability.find_retries(read_priced_saves(spark, data_dir), within_seconds)


def failed_save_replay(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover failed saves that are missing from the order log.

    They are written as API requests to ``replay``, which intake jobs can use as their data directory.
    Failures without a correlation ID or payload are written to ``unreplayable_failures``.
    """
    store = TableStore(spark, output_dir)
    failures_df = read_table(spark, data_dir, "audit_log").where("status = 'Failure'")
    log = read_table(spark, data_dir, "order_log")
    lost_saves_df = store.replace(
        "lost_saves", reliability.lost_saves(failures_df, log)
    )
    store.replace(
        "replay/api_requests.parquet", reliability.as_save_calls(lost_saves_df)
    )
    store.replace(
        "unreplayable_failures", failures_df.where(~reliability.is_replayable())
    )
    return lost_saves_df


def unlanded_publishes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile saves audited as published against the order log, by day."""
    return reliability.count_deliveries(
        read_table(spark, data_dir, "audit_log"),
        read_table(spark, data_dir, "order_log"),
    )


def failure_bursts(
    spark: SparkSession, data_dir: str, gap_seconds: int = 600, min_failures: int = 3
) -> DataFrame:
    """Group audited failures into incidents, using UTC to handle daylight saving transitions."""
    return reliability.group_failure_incidents(
        read_table(spark, data_dir, "audit_log"), gap_seconds, min_failures
    )


def payload_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile payload keys and JSON types to detect schema drift, such as new or misspelled fields."""
    return profile_field_usage(read_table(spark, data_dir, "api_requests"))
